"""Count the tokens of documents, encoding every distinct text once, ever.

Counts are kept in a cache table under the digest of the text and the digest of the tokenizer, so
a new tokenizer version starts afresh and an old one keeps its counts.  A run looks up
all digests, encodes one copy of each text that is missing, appends those counts as a new version
of the cache, and joins the counts to the documents.

The cache belongs in a shared folder that outlives the run.  Versions are only ever appended, so a
repeated or interrupted run leaves it right.

At most the texts that the cache lacks cross the network, once, copies combined beforehand when the
cache is small enough to be broadcast.  Documents then meet their counts by digest alone.

Defined cases: a null text is an empty one, which has no tokens; rows may repeat.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import Counter
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.shared import map_rows
from parity.operators.versioned import append_version, read_all

#: A run of Unicode white space with the word after it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORDS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Words whose counts a task remembers.
REMEMBERED = 200_000
#: Texts or words encoded at once; an encoding takes far more memory than its text.
AT_ONCE = 1000


@lru_cache(maxsize=1)
def _json_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    """Token counts with the ``tokenizers`` library; a worker's tasks share it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def whole(texts: list[str]) -> list[int]:
        return [len(e) for at in range(0, len(texts), AT_ONCE)
                for e in tokenizer.encode_batch_fast(texts[at:at + AT_ONCE], add_special_tokens=False)]

    settings = json.loads(model)
    splitter = settings.get("pre_tokenizer") or {}
    by_word = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
               and not splitter.get("add_prefix_space") and settings.get("normalizer") is None
               and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])
                           for t in settings.get("added_tokens", [])))
    if not by_word:
        return whole
    # This kind never joins a word to the white space after it, so the tokens of a text are those of
    # its words, each with the white space before it.  Words repeat far more often than texts.
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        words = [Counter(WORDS.findall(text)) for text in texts]
        new = list({w for text in words for w in text if w not in known})
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list({w for text in words for w in text})
        known.update(zip(new, whole(new)))
        return [sum(known[w] * n for w, n in text.items()) for text in words]

    return count


@lru_cache(maxsize=1)
def _piece_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    """Token counts with the ``sentencepiece`` library."""
    from sentencepiece import SentencePieceProcessor
    processor = SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]


COUNTERS = {".json": _json_counter, ".model": _piece_counter}


def token_counts(documents: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``tokenizer`` is a ``.json`` or ``.model`` file that the driver can read; its few
    megabytes travel to the tasks.  ``cache`` is the folder of the stored counts."""
    spark = documents.sparkSession
    kind = os.path.splitext(tokenizer)[1]
    if kind not in COUNTERS:
        raise ValueError(f"'{tokenizer}' is none of {sorted(COUNTERS)}")
    with open(tokenizer, "rb") as file:
        model = file.read()
    stored = f"{cache.rstrip('/')}/{hashlib.sha256(model).hexdigest()}"

    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    missing = documents.select(digest.alias("digest"), text.alias("text"))
    known = _known(spark, stored)
    if known is not None:
        missing = missing.join(known, "digest", "left_anti")
    distinct = missing.groupBy("digest").agg(F.first("text").alias("text"))

    def counter():
        count = COUNTERS[kind](model)
        return lambda digests, texts: [digests, count(texts)]

    append_version(map_rows(distinct, counter, "digest binary, n_tokens long"), stored)
    return (documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest"))
            .join(_known(spark, stored), "digest").drop("digest"))


def _known(spark: SparkSession, stored: str) -> DataFrame | None:
    """Stored counts, one row per digest: two runs at once may both have stored a text."""
    rows = read_all(spark, stored)
    return None if rows is None else rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
