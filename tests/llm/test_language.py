"""Which characters count as letters."""

from __future__ import annotations

import pyarrow as pa

from docmirror.llm.arrays import text_slices
from docmirror.llm.language import gram_buckets


def test_flags_and_digits_hold_no_letter_but_rare_scripts_do():
    scotland = "\U0001F3F4\U000E0067\U000E0062\U000E0073\U000E0063\U000E0074\U000E007F"
    texts = [scotland, "123 !?", "\U00020000\U00020001", "Été", ""]
    _, _, letters = gram_buckets(next(text_slices(pa.array(texts))))
    assert letters.tolist() == [0, 0, 2, 3, 0]
