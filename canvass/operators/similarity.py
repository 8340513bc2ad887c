"""Text similarity joins that avoid an all-pairs comparison.

Each text gets a bounded number of signatures (blocking keys), chosen so that two similar texts always share
one. Only texts that share a signature are compared in full. There are no false negatives.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    array_union,
    bit_or,
    bit_xor,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    contains,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    reverse,
    right,
    sequence,
    sha1,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from canvass.operators.joins import (
    join_group_stats,
    lookup_join,
    salted_join,
    with_group_aggregates,
)
from canvass.sources.tables import materialize

TEXTS_PER_TASK = 1000

NUM_SEGMENTS = 8
# Signature buckets with up to this many texts are always compared pairwise.
LARGE_BUCKET_SIZE = 24

# Maximum length of the prefix used as the join key in substring search.
PROBE_LENGTH = 64

# Possible effects of at most one edit in each of two segments: the change in text length, and the shift of
# the substring between the segments. The symmetric cases are covered by the other text's signatures.
LENGTH_DELTAS_AND_SHIFTS = ((0, 0), (0, 1), (1, 0), (1, 1), (2, 1))


def repartition_across_cores(texts: DataFrame, column: str) -> DataFrame:
    """Repartition across all cores before exploding rows. Based on input size, Spark would use too few partitions."""
    return texts.repartition(texts.sparkSession.sparkContext.defaultParallelism, column)


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``count * fraction`` rounded up, without floating-point error."""
    return ceil(count.cast("bigint") * fraction.numerator / fraction.denominator).cast(
        "int"
    )


def _rank_tokens_by_rarity(tokenized_df: DataFrame) -> DataFrame:
    """Return each text's ``tokens`` sorted rarest first, their count (``size``) and a bitmap of their hashes (``bits``)."""
    occurrences = tokenized_df.select("id", explode("tokens").alias("token"))
    return (
        with_group_aggregates(
            occurrences, ["token"], spread_by=["id"], frequency=F.count("*")
        )
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("frequency", "token")))["token"].alias(
                "tokens"
            ),
            F.count("*").cast("int").alias("size"),
            bit_or(expr("shiftleft(1L, pmod(hash(token), 64))")).alias("bits"),
        )
    )


def _build_token_signatures(
    ranked_df: DataFrame, min_overlap: Column, widths: Column
) -> DataFrame:
    """Build a signature for each combination of up to three tokens that could be a text's rarest shared tokens.

    A matching text has at most ``size - min_overlap`` unshared tokens, so only a prefix of its rarest tokens qualifies.
    """
    max_unshared = col("size") - min_overlap
    combinations = ranked_df.withColumn("width", explode(widths)).withColumn(
        "pick_0", lit(-1)
    )
    for n in (1, 2, 3):
        positions = sequence(col(f"pick_{n - 1}") + 1, max_unshared + n - 1)
        combinations = combinations.withColumn(
            f"pick_{n}", explode_outer(when(col("width") >= n, positions))
        )
    signature = xxhash64(*(get("tokens", col(f"pick_{n}")) for n in (1, 2, 3)))
    return combinations.select(signature.alias("signature"), "id", "size", "bits")


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, tokenized_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the texts and Jaccard similarity of the candidate id pairs whose full token sets meet the threshold."""
    intersection_size = F.size(array_intersect("tokens", "other_tokens"))
    union_size = F.size(array_union("tokens", "other_tokens"))
    return (
        candidate_pairs.join(tokenized_df, "id")
        .join(
            tokenized_df.toDF(*(f"other_{column}" for column in tokenized_df.columns)),
            "other_id",
        )
        .filter(intersection_size >= _ceil_fraction(union_size, threshold))
        .select(
            least("text", "other_text").alias("text_a"),
            greatest("text", "other_text").alias("text_b"),
            (intersection_size / union_size).alias("similarity"),
        )
    )


def find_jaccard_pairs(
    texts: DataFrame,
    tokenize: Callable[[Column], Column],
    threshold: Fraction,
    texts_per_task: int = TEXTS_PER_TASK,
) -> DataFrame:
    """Find pairs of distinct texts (``text_a < text_b``) whose Jaccard ``similarity`` meets the threshold.

    Uses the prefix filter from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008),
    with several tokens per signature: names have a small trigram vocabulary, so a single trigram is not
    selective enough. Signatures that are still frequent are salted across tasks. Candidate pairs are first
    compared by 64-bit bitmaps, which prunes most of them during the join.
    """
    # Minimum fraction of its tokens that the smaller of two similar texts shares with the larger.
    min_overlap_ratio = 2 * threshold / (1 + threshold)

    def get_signature_width(smaller_size: Column) -> Column:
        """Return the number of tokens per signature. Long texts use fewer to limit the number of combinations."""
        max_width = (
            when(smaller_size <= 32, 3).when(smaller_size <= 128, 2).otherwise(1)
        )
        return least(max_width, _ceil_fraction(smaller_size, min_overlap_ratio))

    # Use surrogate ids because texts may be long. Materialize them so that they are stable in later steps.
    derived_columns = {
        "id": monotonically_increasing_id(),
        "tokens": tokenize(col("text")),
    }
    tokenized_df = materialize(
        repartition_across_cores(texts.toDF("text"), "text").withColumns(
            derived_columns
        )
    )
    ranked_df = repartition_across_cores(
        materialize(_rank_tokens_by_rarity(tokenized_df)), "id"
    )

    size = col("size")
    smaller_widths = array_distinct(
        transform(sequence(_ceil_fraction(size, threshold), size), get_signature_width)
    )
    smaller_side = _build_token_signatures(
        ranked_df,
        _ceil_fraction(size, min_overlap_ratio),
        array(get_signature_width(size)),
    )
    larger_side = _build_token_signatures(
        ranked_df, _ceil_fraction(size, threshold), smaller_widths
    )
    larger_side = larger_side.toDF("signature", "other_id", "other_size", "other_bits")
    # Each differing bit implies at least one token that appears in only one of the two texts.
    max_overlap = (size + col("other_size") - expr("bit_count(bits ^ other_bits)")) / 2
    candidate_pairs = (
        salted_join(smaller_side, larger_side, "signature", ["id"], texts_per_task)
        .filter(
            size.between(
                _ceil_fraction(col("other_size"), threshold), col("other_size")
            )
        )
        .filter(
            max_overlap
            >= _ceil_fraction(size + col("other_size"), min_overlap_ratio / 2)
        )
        .filter("size < other_size OR id < other_id")
        .select("id", "other_id")
        .distinct()
    )
    return _verify_candidate_pairs(candidate_pairs, tokenized_df, threshold)


def _slice_text(start: Column, end: Column) -> Column:
    return substr("text", start + 1, end - start)


def _build_segment_signatures(texts: DataFrame) -> DataFrame:
    """Build signatures by hashing each text with every pair of its segments removed.

    Two edits affect at most two segments, so the remainder is unchanged. Rows with ``is_own`` describe the
    text itself; the others describe the shorter or shifted texts that it could be an edit of.
    """
    edits = [
        struct(lit(length_delta).alias("growth"), lit(shift).alias("shift"))
        for length_delta, shift in LENGTH_DELTAS_AND_SHIFTS
    ]
    first, second, length_delta, shift, length = map(
        col, ("first", "second", "growth", "shift", "length")
    )

    def get_segment_start(segment: Column) -> Column:
        return floor(segment * length / NUM_SEGMENTS).cast("int")

    remaining_parts = (
        _slice_text(lit(0), get_segment_start(first)),
        _slice_text(
            get_segment_start(first + 1) + shift, get_segment_start(second) + shift
        ),
        _slice_text(
            get_segment_start(second + 1) + length_delta, length + length_delta
        ),
    )
    return (
        texts.select("id", "text", inline(array(*edits)))
        .withColumn("length", F.length("text") - length_delta)
        .filter(length >= 0)
        .withColumn("first", explode(sequence(lit(0), lit(NUM_SEGMENTS - 2))))
        .withColumn("second", explode(sequence(first + 1, lit(NUM_SEGMENTS - 1))))
        # Adjacent segments have no text between them, so they need only one shift per length delta.
        .filter((second > first + 1) | (shift == least(length_delta, lit(1))))
        .select(
            xxhash64(length, first, second, *remaining_parts).alias("signature"),
            ((length_delta == 0) & (shift == 0)).alias("is_own"),
            "id",
        )
    )


def _link_by_template(texts: DataFrame) -> DataFrame:
    """Link the ids of texts in one ``scope`` that share a template: three fixed parts and two gaps of 0-1 characters.

    All texts that match a template are within two edits of each other, so linking each to the smallest id
    yields the same connected components as emitting every pair.
    """
    text_length = F.length("text")
    gaps_df = texts.withColumn("gap_0_end", lit(0))
    for n in (1, 2):
        gaps_df = gaps_df.withColumn(
            f"gap_{n}", explode(sequence(f"gap_{n - 1}_end", text_length))
        )
        gap_ends = sequence(f"gap_{n}", least(col(f"gap_{n}") + 1, text_length))
        gaps_df = gaps_df.withColumn(f"gap_{n}_end", explode(gap_ends))
    template = struct(
        "scope",
        _slice_text(lit(0), col("gap_1")),
        _slice_text(col("gap_1_end"), col("gap_2")),
        _slice_text(col("gap_2_end"), text_length),
    )
    templates_df = gaps_df.select("id", template.alias("template"))
    template_stats = templates_df.groupBy("template").agg(
        F.min("id").alias("other_id"), F.max("id").alias("last_id")
    )
    return join_group_stats(
        templates_df,
        template_stats.filter("other_id != last_id").hint("merge"),
        ["template"],
    ).select("id", "other_id")


def _common_prefix_length(text: Column) -> Column:
    """Aggregate a group's longest common prefix length, which equals that of its minimum and maximum texts."""
    min_text, max_text = F.min(text), F.max(text)
    char_matches = zip_with(
        split(min_text, ""), split(max_text, ""), lambda a, b: a.eqNullSafe(b)
    )
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def _find_large_buckets_with_affixes(bucket_members: DataFrame) -> DataFrame:
    """Find the buckets where templates are cheaper than pairwise comparison, with their common prefix and suffix lengths.

    Common affixes don't affect edit distance, so templates only need to cover the text between them (for numbered
    names, just the number). Per text, template cost is quadratic in that length, while pairwise cost grows with
    the bucket size.
    """
    bucket_stats = bucket_members.groupBy("signature").agg(
        _common_prefix_length(col("text")).alias("n_first"),
        _common_prefix_length(reverse("text")).alias("n_last"),
        F.min(F.length("text")).alias("shortest"),
        F.max(F.length("text")).alias("longest"),
        F.min("text").alias("example"),
        F.count("*").alias("size"),
    )
    affix_hash = unhex(
        sha1(to_json(array(left("example", "n_first"), right("example", "n_last"))))
    )
    return (
        bucket_stats.withColumn(
            "n_last", least("n_last", col("shortest") - col("n_first"))
        )
        .filter("size > pow(longest - n_first - n_last, 2) / 2")
        .select("signature", "n_first", "n_last", affix_hash.alias("scope"))
    )


def link_within_two_edits(
    texts: DataFrame, large_bucket_size: int = LARGE_BUCKET_SIZE
) -> DataFrame:
    """Return edges ``(text, other)`` that connect exactly the distinct texts reachable in steps of at most two edits.

    An edit inserts, deletes or substitutes one code point. Small signature buckets are compared pairwise. Buckets
    above ``large_bucket_size``, such as numbered names, are linked through templates when that is cheaper, at a
    cost linear in the bucket size. The signature join carries ids instead of texts.
    """
    indexed_df = materialize(
        repartition_across_cores(texts.toDF("text"), "text").withColumn(
            "id", monotonically_increasing_id()
        )
    )

    def join_texts(id_pairs: DataFrame) -> DataFrame:
        return (
            id_pairs.join(indexed_df, "id")
            .join(indexed_df.toDF("other", "other_id"), "other_id")
            .select("text", "other")
        )

    signatures_df = _build_segment_signatures(
        repartition_across_cores(indexed_df, "id")
    )
    bucket_stats = signatures_df.groupBy("signature").agg(
        bool_or("is_own").alias("has_own"), F.count("*").alias("size")
    )
    # Size estimates ignore exploded rows, so hint a sort-merge join to stop Spark broadcasting on an underestimate.
    bucket_members = materialize(
        join_group_stats(
            signatures_df,
            bucket_stats.filter("has_own AND size > 1").hint("merge"),
            ["signature"],
        )
    )

    large_bucket_members = (
        bucket_members.filter(col("size") > large_bucket_size)
        .select("signature", "id")
        .join(indexed_df, "id")
    )
    template_buckets = materialize(
        _find_large_buckets_with_affixes(large_bucket_members)
    )
    pairwise_members = lookup_join(
        bucket_members,
        template_buckets.select("signature"),
        "signature",
        ["id"],
        "left_anti",
    )
    own_signatures = pairwise_members.filter("is_own").select(
        "signature", col("id").alias("other_id")
    )
    signature_matches = salted_join(
        pairwise_members.select("signature", "id"),
        own_signatures,
        "signature",
        ["id"],
        LARGE_BUCKET_SIZE,
    )
    # Two texts can share many signatures. Deduplicate and materialize the pairs so that each is compared only once.
    candidate_pairs = signature_matches.filter("id != other_id").selectExpr(
        "least(id, other_id)", "greatest(id, other_id)"
    )
    candidate_pairs = materialize(candidate_pairs.toDF("id", "other_id").distinct())
    pairwise_edges = join_texts(candidate_pairs).filter(
        levenshtein("text", "other", 2) >= 0
    )
    if template_buckets.isEmpty():
        return pairwise_edges
    stripped_text = _slice_text(col("n_first"), F.length("text") - col("n_last")).alias(
        "text"
    )
    stripped_df = lookup_join(
        large_bucket_members, template_buckets, "signature", ["id"]
    ).select("scope", "id", stripped_text)
    template_edges = (
        _link_by_template(repartition_across_cores(stripped_df, "id").distinct())
        .filter("id != other_id")
        .distinct()
    )
    return pairwise_edges.union(join_texts(materialize(template_edges)))


def typo_signatures(
    texts: DataFrame, key: str, text: str, min_length: int
) -> DataFrame:
    """Return ``(key, signature)`` rows. Texts share a signature if they are equal, or long enough and one typo apart.

    A typo inserts, deletes, substitutes or moves a character, so the signatures are hashes of the text with at most
    one character deleted. Each hash XORs one value per character and position, so a running XOR computes all of
    them in time linear in the text length. The input must have one row per key.
    """
    characters = array_append(array_remove(split(text, ""), ""), "")
    characters_df = repartition_across_cores(texts, key).select(
        key, posexplode(characters).alias("place", "character")
    )
    # The trailing empty string is a sentinel that contributes nothing, so deleting it gives the hash of the full text.
    is_sentinel = col("character") == ""
    char_hash, shifted_hash = (
        when(is_sentinel, 0).otherwise(xxhash64("character", col("place") - n))
        for n in (0, 1)
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    is_eligible = is_sentinel | (F.count("*").over(full_window) > min_length)
    signatures_df = characters_df.select(
        key,
        prefix_hash.bitwiseXOR(suffix_hash).alias("signature"),
        is_eligible.alias("is_wanted"),
    )
    return signatures_df.filter("is_wanted").select(key, "signature").distinct()


def find_contained_texts(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the distinct patterns, as ``text``, that are substrings of a longer entry in ``texts``.

    Each text is exploded into substrings of only the lengths that occur among the patterns, which turns the search
    into an equi-join. Long patterns are joined on their prefix and then verified against the matching texts, so
    the cost stays linear in the text length.
    """
    patterns = patterns.toDF("text")
    indexed_df = materialize(
        repartition_across_cores(texts.toDF("stack"), "stack").withColumn(
            "id", monotonically_increasing_id()
        )
    )
    probes = regexp_extract_all("stack", lit(f"(?s)(?=(.{{1,{PROBE_LENGTH}}}))."), 1)
    probes_df = (
        indexed_df.select(
            "id", posexplode(array_distinct(probes)).alias("place", "probe")
        )
        # Only the first probe can span the entire text, so it must not match at full length.
        .withColumn("usable", F.length("probe") - ((col("place") == 0).cast("int")))
    )
    pattern_lengths = (
        patterns.filter(F.length("text") < PROBE_LENGTH)
        .agg(collect_set(F.length("text")))
        .scalar()
    )
    substrings = (
        probes_df.withColumn("lengths", pattern_lengths)
        .select("probe", "usable", explode_outer("lengths").alias("length"))
        .filter("length <= usable")
        .select(left("probe", "length").alias("text"))
    )
    short_matches = patterns.join(
        substrings.distinct().hint("merge"), "text", "left_semi"
    )
    long_matches = (
        patterns.filter(F.length("text") >= PROBE_LENGTH)
        .join(probes_df.hint("merge"), left("text", lit(PROBE_LENGTH)) == col("probe"))
        .join(indexed_df, "id")
        .filter(contains("stack", "text") & (col("stack") != col("text")))
    )
    return short_matches.union(long_matches.select("text")).distinct()
