"""Allow or block URLs using manual rules and association rules mined from labelled URLs.

Uses only built-in functions and Spark's FP-growth, so everything runs in the JVM.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymill.frames import create_literal_df
from daymill.llm.frames import materialize
from daymill.plans.sizing import broadcast_if_small

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_PATH_PATTERN = r"(?s)^/(?:([^/]*)/)?(?:(.*)/)?([^/.]*)(.*)"
_FIELDS = (
    "suffix",
    "domain",
    "site",
    "subdomain",
    "section",
    "folders",
    "name",
    "extension",
    "parameters",
)
_RULE_SCHEMA = "tokens array<string>, rarest string, confidence double, support double"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _URL_PATTERN, group
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``. Empty without ``://``."""
    return F.translate(_extract_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def extract_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``. Empty without ``://``."""
    return _extract_url_part(url, 2)


def match_manual_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null. Ties go to the first rule."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A verdict is either {ALLOW} or {BLOCK}")
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule string, verdict string>")
    )


def tokenize_url(url: Column) -> Column:
    """Split a URL into nine tokens, one per field, such as ``suffix=com``. Missing fields are null.

    The fields are the host's last three labels and its remainder; the path's first folder, remaining folders, file
    name and extension, with numbers normalized to 0; and the query parameter names. FP-growth enumerates every
    subset of a frequent URL's tokens, so the fixed token count prevents a combinatorial explosion on long URLs.
    """
    reversed_labels = F.split(F.reverse(extract_host(url)), r"\.", 4)
    path = F.regexp_replace(F.lower(extract_path(url)), "[0-9]+", "0")
    values = [
        *(F.reverse(F.get(reversed_labels, i)) for i in range(4)),
        *(F.regexp_extract(path, _PATH_PATTERN, group) for group in range(1, 5)),
        F.regexp_replace(_extract_url_part(url, 3), "=[^&]*", ""),
    ]
    prefixes = F.lit([f"{field}=" for field in _FIELDS])
    return F.zip_with(
        prefixes,
        F.array(values),
        lambda prefix, value: F.when(value != "", F.concat(prefix, value)),
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules subsumed by a rule with one token fewer, since they match no additional URLs."""
    subset = F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    ).alias("shorter")
    redundant = rules.select("tokens", subset).join(
        rules.select(F.col("tokens").alias("shorter")), "shorter", "semi"
    )
    return rules.join(redundant, "tokens", "anti")


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    min_urls: int = 5,
) -> DataFrame:
    """Mine association rules that predict ``blocked`` from the tokens of ``url``.

    Each rule has its ``tokens``, the ``rarest`` of them, ``confidence`` (the fraction of matching URLs that are
    blocked) and ``support`` (matching blocked URLs as a fraction of all URLs). A rule must also match at least
    ``min_urls`` blocked URLs. There are at most ``2**9 / min_support`` rules, regardless of input size.

    URLs are deduplicated, and a URL counts as blocked if any of its rows is. Rows with a null in either column are
    ignored. The result is empty if there are too few URLs.
    """
    urls = (
        labelled_urls.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    items = F.array_compact(
        F.array_append(tokenize_url(F.col("url")), F.when(F.col("blocked"), BLOCK))
    )
    baskets = materialize(urls.select(items.alias("items")), "url_baskets")
    n_urls = baskets.count()
    if n_urls < max(min_urls, 1):
        return create_literal_df(labelled_urls.sparkSession, [], _RULE_SCHEMA)

    # Spark rounds the minimum count up, so subtract 0.5 to keep floating-point error from requiring an extra URL.
    model = FPGrowth(
        minSupport=max(min_support, (min_urls - 0.5) / n_urls),
        minConfidence=min_confidence,
    ).fit(baskets)
    block_rules = model.associationRules.filter(F.col("consequent")[0] == BLOCK)
    rules = materialize(
        block_rules.select(
            F.array_sort("antecedent").alias("tokens"), "confidence", "support"
        ),
        "url_rules",
    )
    token_counts = (
        baskets.select(F.explode("items").alias("token")).groupBy("token").count()
    )
    postings = (
        _prune_redundant_rules(rules)
        .withColumn("token", F.explode("tokens"))
        .join(token_counts, "token")
    )
    rarest_token = F.min(F.struct("count", "token"))["token"].alias("rarest")
    mined_rules = postings.groupBy("tokens", "confidence", "support").agg(rarest_token)
    return materialize(
        mined_rules.select("tokens", "rarest", "confidence", "support"), "url_rules"
    )


def _with_mined_rule(df: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Add a ``mined`` struct with the highest-confidence rule whose tokens are a subset of the row's ``tokens``.

    An inverted index keys each rule by its rarest token, so a URL is only compared with a few candidate rules.
    Joining on one field at a time avoids a shuffle to regroup each URL's matches.
    """
    posting_list = F.collect_list(F.struct("confidence", "support", "tokens")).alias(
        "posting"
    )
    index = broadcast_if_small(
        materialize(mined_rules.groupBy("rarest").agg(posting_list), "url_index")
    )
    df = df.withColumn("mined", F.lit(None))
    for i in range(len(_FIELDS)):
        matches = F.filter(
            "posting",
            lambda rule: F.size(F.array_except(rule["tokens"], "tokens")) == 0,
        )
        df = df.join(index, F.col("tokens")[i] == F.col("rarest"), "left")
        df = df.withColumn("mined", F.greatest("mined", F.array_max(matches))).drop(
            "rarest", "posting"
        )
    return df


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, manual_rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked. Manual rules take precedence over mined rules.

    Returns ``page_id``, ``host``, ``path``, the matching manual ``rule`` or null, the ``verdict``, and the matching
    ``mined_rule`` with the highest ``confidence``; ties are broken by support, then by tokens. URLs that match no
    rule are allowed, as are nulls and URLs without ``://``, which get an empty host and path. There is one output
    row per input row, regardless of its id. Other input columns are ignored.
    """
    url = F.col("url")
    url_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "tokens": tokenize_url(url),
    }
    df = pages.select("page_id", "url").withColumns(url_columns)
    df = _with_mined_rule(df, mined_rules).withColumn(
        "written", match_manual_rule(F.col("host"), F.col("path"), manual_rules)
    )
    return df.select(
        "page_id",
        "host",
        "path",
        "written.rule",
        F.coalesce(
            "written.verdict", F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        F.array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )
