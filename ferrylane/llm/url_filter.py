"""Allow or block URLs: by rules where one fits, else by gradient-boosted trees on their spelling.

Features are built-in expressions and the trees are MLlib's, so judging needs no Python and no
shuffle, however many URLs one host has.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    sequence,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from ferrylane.llm.corpus import text_or_empty
from ferrylane.operators.frames import alias_columns
from ferrylane.sources.parquet import materialize

# Words in a host name that mark gambling, pill shops, adult content and advertising networks.
SPAM_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
    "ads",
)
_FOLDS = 5
_PRIOR_WEIGHT = 10
_SUFFIX_KINDS = ("top_level", "domain", "site", "extension")


@dataclass(frozen=True)
class UrlRule:
    """A verdict, ``allow`` or ``block``, for a host and its subdomains below a path prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Trees, and the counts of labelled URLs by suffix. Without two classes there are no trees."""

    block_rate: float
    suffix_counts: DataFrame
    trees: GBTClassificationModel | None


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, and the longest fitting ``rule`` with its verdict.

    The host follows the first ``://`` and has A to Z in lower case. A URL that is null or lacks
    ``://`` has an empty host and path. Of equally long rules the longer host wins, then ``block``.
    """
    host, path = col("host"), col("path")
    winner = lit(None).cast("struct<rule: string, verdict: string>")
    weakest_first = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    )
    cases = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                *alias_columns(
                    {"rule": lit(rule.host + rule.path), "verdict": lit(rule.verdict)}
                )
            ),
        )
        for rule in reversed(weakest_first)
    ]
    parsed = pages.select("page_id", "url", *_parse_host_and_path())
    return parsed.withColumn("fit", coalesce(*cases, winner)).select(
        *parsed.columns, "fit.*"
    )


def weak_labels(
    pages: DataFrame, rules: Sequence[UrlRule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """``url`` and ``blocked`` for a crawl that nobody has labelled by hand.

    The label is the rule's verdict; without a rule, it is whether the host has a spam word.
    """
    spam = col("host").rlike(
        rf"(?<![a-z])(?:{'|'.join(map(re.escape, spam_words))})(?![a-z])"
    )
    blocked = coalesce(col("verdict") == "block", spam if spam_words else lit(False))
    return apply_rules(pages, rules).select("url", blocked.alias("blocked"))


def fit_url_model(
    labelled: DataFrame, max_rows: int = 50_000, trees: int = 20, depth: int = 4
) -> UrlModel:
    """Learn from at most ``max_rows`` distinct pairs of ``url`` and ``blocked``, drawn by hash.

    Rows with a null in either are left out. With one class only, or no rows, the model is constant.
    """
    rows = (
        labelled.select("url", col("blocked").cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    drawn = rows.orderBy(xxhash64("url"), "url", "label").limit(max_rows)
    sample = materialize(
        drawn.select("*", *_parse_host_and_path()), block_rate=avg("label")
    )
    block_rate = sample.metrics["block_rate"] or 0.0

    # A URL only ever sees the counts of the other folds, so its own label is never a feature.
    suffixes = sample.frame.select(
        "label", _fold_id().alias("own"), explode(_suffix_hashes()).alias("key")
    )
    others = array_remove(sequence(lit(0), lit(_FOLDS - 1)), col("own"))
    counts = materialize(
        suffixes.withColumn("fold", explode(others))
        .groupBy(xxhash64("key", "fold").alias("suffix"))
        .agg(F.count("*").alias("seen"), F.sum("label").alias("blocked"))
    ).frame
    if block_rate in (0.0, 1.0):
        return UrlModel(block_rate, counts, None)

    examples = _with_features(sample.frame, counts, block_rate).select(
        "features", "label"
    )
    learner = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0)
    return UrlModel(block_rate, counts, learner.fit(materialize(examples).frame))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Per row of ``page_id`` and ``url``: host, path, ``rule``, ``verdict`` and ``block_score``.

    Where no rule fits, a URL is blocked if the model's score reaches the threshold, or if it has
    no host, as is the case for null. Repeated rows are judged alike; other columns are ignored.
    """
    ruled = apply_rules(pages, rules)
    if model.trees is None:
        scored = ruled.withColumn("block_score", lit(model.block_rate))
    else:
        featured = _with_features(ruled, model.suffix_counts, model.block_rate)
        scored = model.trees.transform(featured)
        scored = scored.withColumn(
            "block_score", vector_to_array(col("probability"))[1]
        )
    unwanted = (col("block_score") >= threshold) | (col("host") == "")
    verdict = coalesce("verdict", when(unwanted, "block").otherwise("allow"))
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score"
    )


def _parse_host_and_path() -> list[Column]:
    host, path = (
        regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    lowered = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [lowered.alias("host"), path.alias("path")]


def _with_features(
    urls: DataFrame, suffix_counts: DataFrame, block_rate: float
) -> DataFrame:
    """Add the vector of ``features``. The counts have at most 16 short rows per sampled URL."""
    joined, features = urls, _lexical_features()
    for index, kind in enumerate(_SUFFIX_KINDS):
        same_suffix = xxhash64(_suffix_hashes()[index], _fold_id()) == col(
            f"{kind}.suffix"
        )
        joined = joined.join(broadcast(suffix_counts).alias(kind), same_suffix, "left")
        seen, blocked = (
            coalesce(f"{kind}.{name}", lit(0)) for name in ("seen", "blocked")
        )
        features.append((blocked + _PRIOR_WEIGHT * block_rate) / (seen + _PRIOR_WEIGHT))
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return joined.select(*urls.columns, vector.alias("features"))


def _lexical_features() -> list[Column]:
    url = text_or_empty("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count(part: Column, pattern: str) -> Column:
        return regexp_count(part, lit(pattern))

    return [
        *(length(part) for part in (url, host, path, query)),
        count(path, "[^/]+"),
        count(host, "[^.]+"),
        count(host, "-"),
        count(query, "[^&;]+"),
        *(
            count(part, "[0-9]") / greatest(length(part), lit(1))
            for part in (url, host)
        ),
        *(character_entropy(part) for part in (url, host)),
    ]


def character_entropy(text: Column) -> Column:
    """The Shannon entropy of a text's characters, in bits; zero for an empty text."""

    def add(bits: Column, character: Column) -> Column:
        share = 1 - length(replace(text, character)) / length(text)
        return bits - share * log2(share)

    return aggregate(array_remove(array_distinct(split(text, "")), ""), lit(0.0), add)


def _suffix_hashes() -> Column:
    """Hashes of the host's last one, two and three labels, and of the file extension."""
    endings = [substring_index("host", ".", -labels) for labels in (1, 2, 3)]
    endings.append(lower(regexp_extract("path", r"\.(\w{1,8})$", 1)))
    kinds = zip(_SUFFIX_KINDS, endings, strict=True)
    return array(*(xxhash64(lit(kind), ending) for kind, ending in kinds))


def _fold_id() -> Column:
    return pmod(F.hash("url"), lit(_FOLDS))
