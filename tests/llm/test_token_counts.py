import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from wattshift.llm import token_counts


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_those_of_whole_texts(name, monkeypatch):
    monkeypatch.setattr(token_counts, "PART_CHARACTERS", 10)
    monkeypatch.setattr(token_counts, "BATCH_CHARACTERS", 100)
    encode, chosen = library(name), random.Random(3)
    pieces = ["word", "a", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", "é", "é", "漢字", "▁", "'s", "12", "<|endoftext|>", "<s>", "Σ"]
    texts = ["".join(chosen.choices(pieces, k=chosen.randint(0, 60))) for _ in range(2000)]
    with open(tokenizer_path(name), "rb") as file:
        counter = token_counts.TokenCounter(file.read(), name.endswith(".model"))
    assert counter.count(texts).tolist() == [len(encode(text)) for text in texts]
    assert sum(len(list(counter.parts(text))) for text in texts) > 1.5 * len(texts)


def test_counts_of_documents(documents, rows, no_documents):
    encode = library("byte_bpe_50k.json")
    found = sorted(map(tuple, token_counts.count_tokens(documents).collect()))
    assert found == sorted((doc_id, len((text or "").encode()), len(encode(text or ""))) for doc_id, text in rows)
    assert token_counts.count_tokens(no_documents).count() == 0
