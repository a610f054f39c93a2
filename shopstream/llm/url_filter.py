"""Allow or block URLs using a rule list, falling back to gradient-boosted trees if none matches.

The model uses only lexical URL features: lengths, depth, digits, entropy, query parameters and
suffix block rates among the labelled URLs. No URLs are fetched and no pages are shuffled.
"""

import re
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
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    get,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_extract,
    replace,
    struct,
    when,
    xxhash64,
)

from shopstream.llm.columns import (
    ascii_lower,
    characters,
    count_matches,
    let,
    temp_column_name,
    flatten_struct,
)
from shopstream.plans.lineage import stage

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pharmacy, spam and tracking sites.
ABUSE_WORDS = (
    "adult ads bet bets casino pills poker porn spam track tracker viagra xxx".split()
)

_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
_SUFFIX_PATTERNS = {
    "top_domain": ("host", r"[^.]*+\z"),
    "domain": ("host", r"(?:[^.]*+\.)?[^.]*+\z"),
    "extension": ("path", r"\.[^./]*+\z"),
}
# Pseudo-count of URLs used to smooth each suffix's block rate toward the overall rate.
_SMOOTHING_WEIGHT = 20
_NUM_FOLDS = 5


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for a lower-case ``host`` and its subdomains, under a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, got {self.verdict!r}")


@dataclass(frozen=True)
class UrlModel:
    """A fitted GBT model with the overall and per-suffix block rates of its training sample.

    ``trees`` is None if the sample has only one class; every URL then scores the overall rate.
    """

    base_rate: float
    suffix_rates: DataFrame
    trees: GBTClassificationModel | None


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. Block wins ties."""
    cases = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
        )
    ]
    return coalesce(*cases, lit(None)).cast("struct<name: string, verdict: string>")


def build_weak_labels(
    pages: DataFrame, rules: Sequence[Rule], abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Build weak labels (``url``, ``blocked``) for an unreviewed crawl.

    A URL is labelled blocked if its host contains an abuse keyword. URLs whose label conflicts with
    a rule are dropped: rules express policy and say nothing about the lexical patterns of abuse.
    """
    url = col("url")
    keyword_pattern = "|".join(map(re.escape, abuse_words)) or "(?!)"
    has_abuse_word = extract_host(url).rlike(
        f"(?<![a-z])(?:{keyword_pattern})(?![a-z])"
    )
    is_blocked_by_rule = (
        match_rule(extract_host(url), extract_path(url), rules)["verdict"] == BLOCK
    )
    labelled = pages.filter(
        coalesce(is_blocked_by_rule, has_abuse_word) == has_abuse_word
    )
    return labelled.select("url", has_abuse_word.alias("blocked"))


def train(
    labelled: DataFrame,
    max_examples: int = 50_000,
    num_trees: int = 12,
    max_depth: int = 3,
    seed: int = 0,
) -> UrlModel:
    """Fit a model on a seeded sample of up to ``max_examples`` distinct (url, blocked) rows.

    Rows containing nulls are dropped. Suffix rates are target-encoded out of fold to prevent
    label leakage.
    """
    url_hash = xxhash64(lit(seed), "url")
    sample = labelled.select("url", col("blocked").cast("double")).dropna().distinct()
    sample = _with_suffixes(sample.orderBy(url_hash, "blocked").limit(max_examples))
    sample = stage(sample.withColumn("fold", pmod(url_hash, lit(_NUM_FOLDS))))
    base_rate = sample.agg(avg("blocked")).first()[0] or 0.0

    suffixes = sample.unpivot(
        ["fold", "blocked"], list(_SUFFIX_PATTERNS), "kind", "suffix"
    )

    def smoothed_rate(condition: Column) -> Column:
        blocked = F.sum(when(condition, col("blocked")).otherwise(0))
        return (blocked + _SMOOTHING_WEIGHT * base_rate) / (
            count_if(condition) + _SMOOTHING_WEIGHT
        )

    # The extra last fold is empty, so its out-of-fold rates cover the whole sample.
    fold_rates = array(
        *[smoothed_rate(col("fold") != fold) for fold in range(_NUM_FOLDS + 1)]
    )
    rates = stage(suffixes.groupBy("kind", "suffix").agg(fold_rates.alias("rates")))
    if base_rate in (0, 1):
        return UrlModel(base_rate, rates, None)
    estimator = GBTClassifier(
        labelCol="blocked",
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        seed=seed,
    )
    examples = stage(
        _with_features(sample, rates, base_rate).select("features", "blocked")
    )
    return UrlModel(base_rate, rates, estimator.fit(examples))


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``verdict`` and the model's ``risk``.

    If no rule matches, a URL is blocked when its risk exceeds 0.5. Null URLs are treated as empty
    strings. Rows are classified independently, so duplicates get the same result.
    """
    df = pages.select(struct("*").alias("row"), coalesce("url", lit("")).alias("url"))
    df = _with_suffixes(df).withColumn("fold", lit(_NUM_FOLDS))
    risk = lit(model.base_rate)
    if model.trees is not None:
        df = model.trees.transform(
            _with_features(df, model.suffix_rates, model.base_rate)
        )
        risk = vector_to_array("probability")[1]
    rule = match_rule(col("host"), col("path"), rules)
    verdict = coalesce(rule["verdict"], when(risk > 0.5, BLOCK).otherwise(ALLOW))
    results = struct(
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        risk.alias("risk"),
    )
    temp_name = temp_column_name()
    return flatten_struct(df.select("row.*", results.alias(temp_name)), temp_name)


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a text's character frequencies, in bits per character."""

    def accumulate(acc: Column, char: Column) -> Column:
        frequency = 1 - length(replace(text, char)) / length(text)
        return acc - let(frequency, lambda p: p * log2(p))

    return aggregate(array_distinct(characters(text)), lit(0.0), accumulate)


def _with_suffixes(urls: DataFrame) -> DataFrame:
    urls = urls.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    # Anchor matches at the start or after a dot to keep the search linear on very long hosts.
    anchors = {"host": "(?<![^.])", "path": ""}
    return urls.withColumns(
        {
            kind: regexp_extract(column, anchors[column] + regex, 0)
            for kind, (column, regex) in _SUFFIX_PATTERNS.items()
        }
    )


def _with_features(urls: DataFrame, rates: DataFrame, base_rate: float) -> DataFrame:
    """Add the ``features`` vector.

    Rates are broadcast, since each suffix type has at most one row per training example.
    """
    for kind in _SUFFIX_PATTERNS:
        lookup = rates.filter(col("kind") == kind).select(xxhash64("suffix"), "rates")
        lookup = lookup.toDF(f"{kind}_hash", f"{kind}_rates")
        urls = urls.join(
            broadcast(lookup), xxhash64(kind) == col(f"{kind}_hash"), "left"
        )
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"\A[^?#]*+\?([^#]*+)", 1)
    features = [
        *map(length, (url, host, path, query)),
        count_matches(path, "[^/]+"),
        count_matches(host, r"[^.]+"),
        count_matches(host, "-"),
        count_matches(query, "[^&]+"),
        *[count_matches(x, "[0-9]") / greatest(length(x), lit(1)) for x in (url, host)],
        *map(entropy, (url, host)),
        *[
            coalesce(get(f"{kind}_rates", "fold"), lit(base_rate))
            for kind in _SUFFIX_PATTERNS
        ],
    ]
    return urls.withColumn("features", array_to_vector(array(*features)))
