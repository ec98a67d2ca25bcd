"""Token counts against the tokenizers library."""

import random

from tokenizers import Tokenizer

from tickframe.llm.byte_pair import default_tokenizer_file
from tickframe.llm.token_counts import count_tokens


def test_counts_equal_the_library(spark):
    rng = random.Random(5)
    parts = ["a", "A", " ", "\n", "é", "漢", "12", "'re", "=-", "<|endoftext|>", "😀", "ing", "aaaa", " ", "x" * 70, "ab" * 300]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    # Words that take many rounds, and runs of one letter.
    texts += ["".join(rng.choice("abcdefgehinorst") for _ in range(rng.randint(400, 3000))) for _ in range(40)]
    texts += ["a" * n for n in (1, 2, 3, 511, 512, 513, 40_001)] + [None, "", "<|endoftext|>"]
    library = Tokenizer.from_file(default_tokenizer_file())
    known = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = [(i, t, "x", "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "one two", "x", "x")], "doc_id long, text string, n_tokens string, n_bytes string")
    found = sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in count_tokens(docs).where("doc_id is not null").collect())
    expected = [(i, len((t or "").encode()), n) for i, (t, n) in enumerate(zip(texts, known))]
    assert found == sorted([*expected, expected[0]])
    assert count_tokens(docs).where("doc_id is null and n_tokens = 2").count() == 1
    assert count_tokens(docs.limit(0)).count() == 0
