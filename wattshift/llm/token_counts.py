"""How many tokens each text of a corpus has.

Texts are encoded in batches inside Arrow functions, and only the counts leave
them. A batch is filled by bytes, not by rows, so that a few long texts take no
more memory than many short ones. A long text is cut where a token can't reach
over: where white space follows a word. The counts of its parts add up to its own.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PART_CHARACTERS = 50_000
BATCH_CHARACTERS = 500_000

# A space or line break after a word: byte-level pieces begin there.
BEFORE_SPACE = re.compile(r"(?<=\S)[ \n]")
# A single space between words, for which a SentencePiece model puts its word mark.
SINGLE_SPACE = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


class TokenCounter:
    """Counts the tokens of texts as the library of the tokenizer's file does.

    Begin, end and other added special tokens are left out. Names of special
    tokens inside a text are handled as the library does by default.
    """

    def __init__(self, definition: bytes, is_sentencepiece: bool):
        self.encode: Callable[[list[str]], list]
        if is_sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=definition)
            self.encode = functools.partial(model.encode, num_threads=1)
            self.boundary, self.dropped = SINGLE_SPACE, 1
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        tokenizer = Tokenizer.from_str(definition.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.encode = functools.partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        added = tokenizer.get_added_tokens_decoder().values()
        is_cuttable = not any(token.lstrip or token.rstrip or re.search(r"\s", token.content) for token in added)
        self.boundary, self.dropped = (BEFORE_SPACE if is_cuttable else None), 0

    def parts(self, text: str) -> Iterator[str]:
        """The text, cut at the first safe place after every ``PART_CHARACTERS``."""
        start = 0
        while self.boundary and len(text) - start > PART_CHARACTERS:
            found = self.boundary.search(text, start + PART_CHARACTERS)
            if not found:
                break
            yield text[start : found.start()]
            start = found.start() + self.dropped
        yield text[start:] if start else text

    def count(self, texts: list[str]) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        batch, owners, size = [], [], 0
        for owner, text in enumerate(texts):
            for part in self.parts(text):
                batch.append(part)
                owners.append(owner)
                size += len(part)
                if size >= BATCH_CHARACTERS:
                    np.add.at(counts, owners, [len(tokens) for tokens in self.encode(batch)])
                    batch, owners, size = [], [], 0
        if batch:
            np.add.at(counts, owners, [len(tokens) for tokens in self.encode(batch)])
        return counts


@functools.lru_cache(maxsize=1)
def _counter(definition: bytes, is_sentencepiece: bool) -> TokenCounter:
    return TokenCounter(definition, is_sentencepiece)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``tokenizer_path`` is a ``.json`` file for the tokenizers library or a ``.model``
    file for SentencePiece; its content, of a fixed size, is sent to the executors.
    A missing text counts as an empty one, with no bytes and no tokens. Repeated rows
    are counted each. Other columns are ignored.
    """
    path = tokenizer_path or default_tokenizer_path()
    with open(path, "rb") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    is_sentencepiece = path.endswith(".model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value, is_sentencepiece)
        for batch in batches:
            counts = counter.count([text.as_py() for text in batch.column("text")])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
