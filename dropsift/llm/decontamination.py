"""Detect benchmark contamination with a prefix-filtered set similarity join. Everything runs in the JVM.

Each benchmark item is split into *probes* (word n-grams), each represented as a set of shingles with their offsets.
A document span that contains ``needed`` of a probe's ``n`` shingles must contain at least one of any
``n - needed + 1`` of them, so only that prefix of the rarest shingles is joined to the corpus. Candidates that fall
outside their document's bounds are dropped, and the rest are verified word by word over a span of the probe's length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropsift.llm.columns import ascii_lower, null_to_empty, row_key, unique_column_name
from dropsift.operators.planning import repartition_small_scan, with_columns_no_inline
from dropsift.operators.skew import lookup_join
from dropsift.sources.scratch import materialize

# Matches runs of lowercase ASCII letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Benchmark shingles are broadcast to the corpus scan as a Bloom filter of at most 2 ** _FILTER_BITS (block, bits) rows.
_FILTER_BITS = 21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    probe_words: int = 13,
    shingle_words: int = 4,
    containment: float = 1.0,
    min_percent: int = 5,
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``contaminated`` flag.

    A probe is any ``probe_words`` consecutive words of an item's ``text``, or the whole item if it is shorter. It
    matches a document span that has at least a ``containment`` fraction of its shingles at the same offsets; 1
    requires an exact match. Words in matching spans are hits, and a document is contaminated if it has hits in at
    least ``min_percent`` percent of its words. A larger ``shingle_words`` produces fewer false-positive candidates.

    Null texts and texts without words are treated as empty in both inputs. Items with a null ``item_id`` produce
    hits but are not listed. Rows with null or duplicate ids are each evaluated on their own text. Other columns
    are ignored.
    """
    if not (0 < containment <= 1 and 0 < shingle_words <= probe_words):
        raise ValueError(
            "containment must be above 0 and at most 1, and shingles must fit into a probe"
        )
    item_probes = materialize(_build_probes(benchmark, probe_words))
    tokens = materialize(
        _explode_probe_shingles(
            item_probes.select("probe").distinct(), shingle_words, containment
        )
    )
    scanned = materialize(_scan(docs, tokens, probe_words, shingle_words))
    bloom_hits = scanned.filter(F.isnotnull("context"))
    matches = materialize(
        _verify_candidates(
            bloom_hits.join(
                materialize(_select_prefix_tokens(tokens, bloom_hits)), "shingle"
            )
        )
    )

    positions = F.explode(F.sequence("start", F.col("start") + F.size("probe") - 1))
    hits = (
        matches.select("key", positions.alias("word"))
        .groupBy("key")
        .agg(F.count_distinct("word").alias("n_hit"))
    )
    matched_items = (
        matches.join(item_probes, "probe")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    n_hit = F.zeroifnull("n_hit")
    return (
        scanned.filter("is_first")
        .join(hits, "key", "left")
        .join(matched_items, "key", "left")
        .select(
            "key",
            "key.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns and any uncontaminated duplicates."""
    key_col = unique_column_name(docs, "key")
    contaminated = find_contamination(docs, benchmark, **options).filter("contaminated")
    # Materialize the keys so Spark knows their size and broadcasts them when possible instead of shuffling the texts.
    contaminated_keys = materialize(
        contaminated.select(F.col("key").alias(key_col)).distinct()
    )
    return docs.join(contaminated_keys, row_key(docs) == F.col(key_col), "left_anti")


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(ascii_lower(null_to_empty(text_col)), F.lit(WORD), 0)


def _hash_shingle(
    words_col: str, start: Column, width: Column, max_width: int
) -> Column:
    """Hash ``width`` consecutive words beginning at index ``start``."""
    return F.xxhash64(
        width,
        *(F.when(width > i, F.get(words_col, start + i)) for i in range(max_width)),
    )


def _build_probes(benchmark: DataFrame, probe_words: int) -> DataFrame:
    """Return the distinct (``item_id``, ``probe``) pairs, where each probe is an array of words."""
    items = with_columns_no_inline(
        benchmark.select("item_id", "text"), words=_tokenize("text")
    ).filter(F.size("words") > 0)
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - probe_words + 1, F.lit(1)))
    )
    probe = F.slice("words", F.col("start"), probe_words)
    return (
        items.withColumn("start", starts)
        .select("item_id", probe.alias("probe"))
        .distinct()
    )


def _explode_probe_shingles(
    probes: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Return one row per probe ``shingle``, with its ``offset``, ``width``, and the ``total`` and ``needed`` counts."""
    exploded = (
        probes.withColumn("width", F.least(F.size("probe"), F.lit(shingle_words)))
        .withColumn("total", F.size("probe") - F.col("width") + 1)
        .withColumn(
            "needed",
            F.greatest(F.ceil(F.round(F.col("total") * containment, 9)), F.lit(1)),
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("total") - 1)))
    )
    return exploded.withColumn(
        "shingle",
        _hash_shingle("probe", F.col("offset"), F.col("width"), shingle_words),
    )


def _scan(
    docs: DataFrame, tokens: DataFrame, probe_words: int, shingle_words: int
) -> DataFrame:
    """Scan the corpus once, keeping each document's first row and every shingle that passes the Bloom filter.

    Bloom filter hits include the surrounding words as ``context``, so verification does not need to rescan the texts.
    """
    widths = sorted(
        row.width for row in tokens.select("width").distinct().collect()
    ) or [shingle_words]
    block = F.shiftrightunsigned("shingle", 64 - _FILTER_BITS)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = tokens.groupBy(block.alias("block")).agg(
        F.bit_or(bitmask).alias("bits")
    )

    texts = repartition_small_scan(docs.select("doc_id", "text"))
    position = F.col("position")
    shingles = F.array(
        *(_hash_shingle("words", position, F.lit(width), width) for width in widths)
    )
    is_bloom_hit = F.col("bits").bitwiseAND(bitmask) == bitmask
    is_first = (F.zeroifnull(position) == 0) & (F.col("width_no") == 0)
    context_start = F.greatest(position - (probe_words - shingle_words), F.lit(0))
    context = F.slice(
        "words", context_start + 1, position - context_start + probe_words
    )
    return (
        with_columns_no_inline(texts, key=row_key(texts), words=_tokenize("text"))
        .select("key", "words", F.posexplode_outer("words").alias("position", "word"))
        .select(
            "key",
            "words",
            "position",
            F.posexplode(shingles).alias("width_no", "shingle"),
        )
        .join(F.broadcast(bloom_filter), block == F.col("block"), "left")
        .filter(is_first | is_bloom_hit)
        .select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            is_first.alias("is_first"),
            "position",
            "shingle",
            context_start.alias("context_start"),
            F.when(is_bloom_hit, context).alias("context"),
        )
    )


def _select_prefix_tokens(tokens: DataFrame, bloom_hits: DataFrame) -> DataFrame:
    """Select each probe's rarest tokens by corpus frequency, keeping enough to guarantee no false negatives."""
    frequencies = bloom_hits.groupBy("shingle").agg(F.count("*").alias("frequency"))
    window = Window.partitionBy("probe").orderBy(F.zeroifnull("frequency"), "offset")
    ranked = lookup_join(tokens, frequencies, ["shingle"], "left").withColumn(
        "rank", F.row_number().over(window)
    )
    return ranked.filter("rank <= total - needed + 1 AND frequency > 0").select(
        *tokens.columns
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return ``key``, ``start`` and ``probe`` for candidates that are in bounds and have enough matching shingles."""
    start = F.col("position") - F.col("offset")
    length = F.size("probe")
    width = F.col("width")
    in_bounds = (F.col("n_words") >= length) & start.between(
        0, F.col("n_words") - length
    )

    def shingle_matches_at(pos: Column) -> Column:
        return F.slice(
            "context", start - F.col("context_start") + pos, width
        ) == F.slice("probe", pos, width)

    overlap = F.size(F.filter(F.sequence(F.lit(1), "total"), shingle_matches_at))
    return candidates.filter(F.when(in_bounds, overlap) >= F.col("needed")).select(
        "key", start.alias("start"), "probe"
    )
