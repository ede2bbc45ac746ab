"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
DOCS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 1000
UNKNOWN = "und"
_BREAKS = re.compile(r"[\W\d_]+")
_BITS = 21


def ngrams(text: str) -> np.ndarray:
    """Codes of all 1- to 3-letter grams of a text, sorted.

    Letters are lower-cased; whatever lies between words counts as one blank, which also
    marks where words begin and end.
    """
    clean = f" {_BREAKS.sub(' ', text.lower()).strip()} "
    c = np.frombuffer(clean.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    pairs = c[:-1] << _BITS | c[1:]
    grams = np.concatenate([c[c != 32], pairs, pairs[:-1] << _BITS | c[2:]])
    grams.sort()
    return grams


def counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[first], np.diff(first, append=len(grams))


def ranked(text: str, size: int) -> np.ndarray:
    """The most frequent grams, most frequent first; ties by code."""
    grams, counts = counted(ngrams(text))
    return grams[np.argsort(-counts, kind="stable")[:size]]


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def learn_profiles(docs: DataFrame, profile_size: int = PROFILE_SIZE,
                   docs_per_language: int = DOCS_PER_LANGUAGE) -> dict[str, list[int]]:
    """The most frequent grams of each language, ranked.

    Counts the whole texts of up to ``docs_per_language`` labelled rows per language,
    picked by a hash of the row. Rows without ``text`` or ``lang`` teach nothing. At most
    ``MAX_LANGUAGES`` languages can be learned.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    names = labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).count()
    if names > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    limit = (labelled.select("lang", F.xxhash64("text").alias("_h"))
             .withColumn("_k", F.row_number().over(Window.partitionBy("lang").orderBy("_h")))
             .where(F.col("_k") <= docs_per_language)
             .groupBy("lang").agg(F.max("_h").alias("_last")))
    chosen = (labelled.join(F.broadcast(limit), "lang")
              .where(F.xxhash64("text") <= F.col("_last")).select("text", "lang"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams = np.concatenate([ngrams(t) for t in texts])
                grams.sort()
                values, counts = counted(grams)
                yield pd.DataFrame({"lang": lang, "gram": values, "n": counts})

    totals = (chosen.mapInPandas(count, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (totals.withColumn("rank", F.row_number().over(order))
           .where(F.col("rank") <= profile_size).collect())
    profiles: dict[str, list[int]] = {}
    for row in sorted(top, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]],
                      text: str | Column = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from the whole text.

    Each of the text's most frequent grams adds how far its rank lies from its rank in
    the language's profile, or the profile's length if it is missing there. The language
    with the least sum wins, ties by name. ``score`` is 1 for equal ranks and 0 if no gram
    is known. Null texts and texts without a letter, and all texts if nothing was
    learned, get ``und`` and 0. Input columns of these two names are replaced.
    """
    size = max([1, *map(len, profiles.values())])
    names = sorted(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = np.unique([g for p in profiles.values() for g in p]).astype(np.int64)
        ranks = np.full((len(names), len(known) + 1), -1)
        for i, name in enumerate(names):
            ranks[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))
        for texts in batches:
            rows = []
            for value in texts:
                if not names or not has_letter(value):
                    rows.append((UNKNOWN, 0.0))
                    continue
                grams = ranked(value, size)
                at = np.searchsorted(known, grams)
                at[known[np.minimum(at, len(known) - 1)] != grams] = len(known)
                there = ranks[:, at]
                away = np.where(there < 0, size, abs(there - np.arange(len(grams)))).sum(axis=1)
                best = int(away.argmin())
                rows.append((names[best], 1 - away[best] / (size * len(grams))))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    column = F.col(text) if isinstance(text, str) else text
    out = docs.select(*kept, predict(column).alias("_found"))
    return out.select(*kept, "_found.lang_pred", "_found.score")
