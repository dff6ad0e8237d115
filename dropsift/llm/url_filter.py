"""Classify URLs as allowed or blocked using rules, falling back to boosted trees on lexical features.

Feature extraction, training and scoring are all DataFrame operations, and features use only the ``url`` column.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsift.llm.boosting import MAX_BIN, BoostedTrees, fit_boosted_trees
from dropsift.llm.columns import (
    ascii_lower,
    null_to_empty,
    alias_input_columns,
    restore_columns_with_results,
)
from dropsift.operators.planning import with_columns_no_inline
from dropsift.operators.skew import lookup_join
from dropsift.sources.scratch import materialize

# Suffixes with fewer labelled URLs fall back to the overall block rate to avoid target leakage.
_MIN_SUFFIX_URLS = 10


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``. Hosts must be lowercase."""

    host: str
    path: str
    blocks: bool


@dataclass(frozen=True)
class UrlModel:
    """Trained URL classifier. ``suffix_shares`` is a DataFrame because it grows with the number of labelled sites."""

    suffix_shares: DataFrame
    overall_share: float
    trees: BoostedTrees


def label_by_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each ``url`` with a rule-based ``blocked`` label, which is null if no rule matches."""
    return _parsed(urls.select("url")).select(
        "url", _match_rule(rules)["blocks"].alias("blocked")
    )


def train_url_model(labelled: DataFrame, **boosting_params: float) -> UrlModel:
    """Train on all rows of ``url`` and ``blocked``, passing ``boosting_params`` to ``fit_boosted_trees``.

    Unlabelled rows are ignored, null URLs are treated as empty strings, and rows are not deduplicated.
    """
    examples = materialize(
        _parsed(labelled.select("url", "blocked").filter(F.isnotnull("blocked")))
    )
    prior = examples.agg((F.count_if("blocked") + 1) / (F.count("*") + 2)).first()[0]
    suffixes = examples.select(
        "blocked",
        F.posexplode(F.array(*_suffix_columns().values())).alias("kind", "suffix"),
    )
    counts = suffixes.groupBy("kind", "suffix").agg(
        F.count("*").alias("urls"), F.count_if("blocked").alias("blocked")
    )
    block_rate = ((F.col("blocked") + prior) / (F.col("urls") + 1)).alias("share")
    suffix_rates = materialize(
        counts.filter(F.col("urls") >= _MIN_SUFFIX_URLS).select(
            "kind", "suffix", block_rate
        )
    )
    features = _with_features(examples, suffix_rates, prior)
    trees = fit_boosted_trees(
        features,
        [*_suffix_columns(), *_lexical_features()],
        F.col("blocked"),
        **boosting_params,
    )
    return UrlModel(suffix_rates, prior, trees)


def classify_urls(
    df: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule``, ``verdict`` and model ``block_score``.

    The longest matching rule takes precedence, and blocking rules win ties. If no rule matches, URLs scoring above
    ``threshold`` are blocked, so a model trained without labels allows them. The host is parsed after the first
    ``://`` and ASCII-lowercased. Null URLs and URLs without ``://`` get an empty host and path. Rows are classified
    independently, so ids and duplicates have no effect. Existing columns with the output names are overwritten,
    and all others are preserved.
    """
    df, inputs = alias_input_columns(df)
    features = _with_features(
        _parsed(df.withColumn("url", inputs["url"])),
        model.suffix_shares,
        model.overall_share,
    )
    scored = features.withColumns(
        {"fit": _match_rule(rules), "block_score": model.trees.probability()}
    )
    is_blocked = F.coalesce("fit.blocks", F.col("block_score") > threshold)
    outputs = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("fit.rule"),
        "verdict": F.when(is_blocked, "block").otherwise("allow"),
        "block_score": F.col("block_score"),
    }
    return restore_columns_with_results(scored, inputs, outputs)


def _parsed(df: DataFrame) -> DataFrame:
    pattern = "://([^/?#]*)([^?#]*)"
    host, path = (F.regexp_extract("url", pattern, group) for group in (1, 2))
    return with_columns_no_inline(
        df.withColumn("url", null_to_empty("url")), host=ascii_lower(host), path=path
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return the highest-priority match as a struct of ``rule`` and ``blocks``, or null if no rule matches."""
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.blocks).alias("blocks"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), rule.blocks),
            reverse=True,
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, blocks: boolean>")
    )


def _suffix_columns() -> dict[str, Column]:
    """Return the URL components to target-encode by block rate, keyed by feature name."""
    tld = F.substring_index("host", ".", -1)
    last_segment = F.substring_index("path", "/", -1)
    return {
        "ending_share": tld,
        "site_share": F.substring_index("host", ".", -2),
        "section_share": F.concat(tld, F.substring_index("path", "/", 2)),
        "extension_share": F.when(
            last_segment.contains("."), F.substring_index(last_segment, ".", -1)
        ).otherwise(""),
    }


def _lexical_features() -> dict[str, Column]:
    """Return binned lexical features, with log-scale bins for counts and linear bins for ratios and entropy."""

    def count_matches(column: Column | str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    counts = {
        "length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "parameters": count_matches(
            F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1), "[^&]+"
        ),
    }
    ratios = {
        "digit_ratio": F.try_divide(count_matches("url", "[0-9]"), F.length("url")),
        "host_digit_ratio": F.try_divide(
            count_matches("host", "[0-9]"), F.length("host")
        ),
        "entropy": entropy(F.col("url")) / 8,
    }
    binned = {name: F.floor(6 * F.log2(count + 1)) for name, count in counts.items()}
    return binned | {
        name: F.floor(F.zeroifnull(ratio) * MAX_BIN) for name, ratio in ratios.items()
    }


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""
    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    probabilities = F.transform(
        characters,
        lambda character: 1 - F.length(F.replace(text, character)) / F.length(text),
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def _with_features(
    parsed: DataFrame, suffix_rates: DataFrame, prior: float
) -> DataFrame:
    df = with_columns_no_inline(parsed, **_lexical_features())
    for kind, (name, suffix) in enumerate(_suffix_columns().items()):
        rate_lookup = suffix_rates.filter(F.col("kind") == kind).select(
            "suffix", F.col("share").alias(name)
        )
        df = lookup_join(
            df.withColumn("suffix", suffix), rate_lookup, ["suffix"], "left"
        )
        df = df.withColumn(name, F.floor(F.coalesce(name, F.lit(prior)) * MAX_BIN))
    return df
