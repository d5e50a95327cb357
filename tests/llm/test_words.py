"""Both ways to split texts find the same words."""

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm.words import quick_words, split_words


@pytest.mark.parametrize("texts", [
    [], [None, ""], ["a b", "b", "", "c"], ["no", "space", "between"], [" a\tb\n\nlonger-than-eight longer-than-eighu ", "longer-than-eight"],
    ["é" * 40 + " é\r" + "é" * 41, "é" * 40, "x" * 8 + " " + "x" * 9 + " " + "x" * 16 + " " + "x" * 17],
])
def test_quick_words(texts):
    a, b = (f(pa.array(texts, pa.string())) for f in (split_words, quick_words))
    for name in ("starts", "lengths", "bounds", "offsets"):
        assert np.array_equal(getattr(a, name), getattr(b, name))
    assert np.array_equal(a.hashes[:, None] == a.hashes, b.hashes[:, None] == b.hashes)
