"""Token counts of whole texts without running the tokenizer over whole texts.

No piece of the vocabulary reaches from one word into the white space that
follows it, so a text's tokens are those of its pre-tokens: each word with the
spaces before it.  Lengths of frequent pre-tokens come from a table sent to
every task, the others are encoded once and kept in the task's cache.
"""

from __future__ import annotations

import os
import re

import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.text import column, map_batches, read_table

PRE_TOKEN = re.compile(" *[^ ]+| +")


def pre_tokens(text: str) -> list[str]:
    """The text's pre-tokens, each without the one space that the tokenizer puts before any input."""
    text = text.replace("▁", " ")
    if text and not ("  " in text or text[0] == " " or text[-1] == " "):
        return text.split(" ")
    return [x[1:] for x in PRE_TOKEN.findall(f" {text}")] if text else []


def splits_at_spaces(tokenizer: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether tokens of a text are the tokens of its pre-tokens under this model."""
    pieces = map(tokenizer.id_to_piece, range(tokenizer.get_piece_size()))
    return (not any(re.search("[^▁]▁", x) for x in pieces)
            and tokenizer.encode("a  b", out_type=str)[0][0] == "▁"
            and "".join(tokenizer.encode("a  b ", out_type=str)) == "▁a▁▁b▁")


def word_lengths(tokenizer: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Token counts of the frequent pre-tokens: the words that the vocabulary has a piece of its own for.

    A vocabulary is made of the commonest strings of its language, so this
    table needs no pass over the texts and is no larger than the vocabulary.
    """
    pieces = map(tokenizer.id_to_piece, range(tokenizer.get_piece_size()))
    words = [x[1:] for x in pieces if re.fullmatch("▁[^▁]+", x)]
    return dict(zip(words, map(len, tokenizer.encode(words, num_threads=1)), strict=True)) | {"": 1}


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096, cache_chars: int = 3_000_000) -> DataFrame:
    """Counts each text's tokens; returns doc_id, n_bytes, n_tokens and over_limit (n_tokens > ``limit``).

    Whole texts are counted, without begin, end or other added tokens.  A null
    text counts as empty and has no tokens.  Each input row gives one row.
    Under a model whose pieces can span words, each text is encoded whole.
    A worker remembers the counts of words with ``cache_chars`` characters in all,
    and forgets them once they are more.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    split = splits_at_spaces(tokenizer)
    lengths = word_lengths(tokenizer) if split else {}
    worker: dict = {}

    def rows(batch):
        if not worker:
            worker.update(encode=sentencepiece.SentencePieceProcessor(model_proto=model).encode, cache=dict(lengths), held=0)
        encode, cache = worker["encode"], worker["cache"]
        texts, totals = column(batch, "text"), []
        for text in texts.to_pylist():
            if not split:
                totals.append(len(encode(text or "")))
                continue
            words = pre_tokens(text or "")
            missed = [x for x in set(words) if x not in cache]
            if missed:
                if worker["held"] > cache_chars:
                    cache, worker["held"] = dict(lengths), 0
                    worker["cache"] = cache
                    missed = [x for x in set(words) if x not in cache]
                worker["held"] += sum(map(len, missed))
                cache.update(zip(missed, map(len, encode(missed, num_threads=1)), strict=True))
            totals.append(sum(map(cache.__getitem__, words)))
        return {"doc_id": column(batch, "doc_id"), "n_bytes": pc.fill_null(pc.binary_length(texts), 0),
                "n_tokens": totals, "over_limit": [n > limit for n in totals]}

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), rows,
                       "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document under the 32,000-piece model in the TOKENIZER_DIR folder."""
    return count_tokens(read_table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
