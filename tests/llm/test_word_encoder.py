import os

import pyarrow as pa
from tokenizers import Tokenizer

from finmart.llm import token_output


def test_full_word_table_changes_no_ids(monkeypatch):
    """Words are encoded alike before and after the table of known words is emptied."""
    monkeypatch.setattr(token_output, "KNOWN_WORDS", 3)
    monkeypatch.setattr(token_output, "WORDS_AT_ONCE", 2)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    encoder, whole = token_output.WordEncoder(content), Tokenizer.from_str(content)
    monkeypatch.setattr(token_output, "WORDS_IN_LINE", 2)
    # Made-up texts: letters that change length in lower case, marks without a letter, control strings, odd blanks.
    odd = ["\u0130stanbul \u1e9e \u0308\u0301 \ufb01n", "<|startoftext|> a<|endoftext|>b", "\u00a0x\u2003 y\u3000 \u200b \x00 z", "\ud55c\uad6d 're"]
    columns = [odd, ["one two three", "", None], ["two four, five six's"], ["one \t seven", "two"], ["   "]]
    for column in columns:
        ids, counts = zip(*encoder.encode(pa.array(column, pa.string())))
        expected = [whole.encode(text or "", add_special_tokens=False).ids for text in column]
        assert [i for part in ids for i in part] == [i for text in expected for i in text]
        assert [n for part in counts for n in part] == [len(text) for text in expected]
