"""Train an organization name matcher on hand-labelled pairs and use it to suggest normalization rules."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    arrays_overlap,
    avg,
    bool_or,
    coalesce,
    col,
    exp,
    greatest,
    length,
    levenshtein,
    lit,
    max_by,
    pmod,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from canvass.functions.names import members, spelling_key
from canvass.functions.text import normalize_words
from canvass.operators.joins import join_group_stats
from canvass.operators.ordering import with_row_number
from canvass.operators.reshape import union_all
from canvass.operators.similarity import find_contained_texts, typo_signatures
from canvass.plans.parties import count_party_records
from canvass.profiles import Rulebook
from canvass.session import run_concurrently
from canvass.sources.tables import materialize

# Edit distance threshold. All greater distances are treated as equally dissimilar.
MAX_EDITS = 4

# A name counts as a typo only if the canonical name is this many times as frequent. Abbreviations of different
# parties often differ by one letter, so they need a much higher ratio, and the shortest never qualify.
TYPO_FREQUENCY_RATIO = 3
ABBREVIATION_FREQUENCY_RATIO = 100
MAX_ABBREVIATION_LENGTH = 8
MIN_TYPO_LENGTH = 5

RULE_NO_STEP = 10


def with_features(pairs: DataFrame) -> DataFrame:
    """Add symmetric binary ``features`` comparing ``name_a`` and ``name_b``. Nulls are treated as empty strings."""
    pairs = pairs.withColumns(
        {
            f"words_{side}": split(
                normalize_words(coalesce(f"name_{side}", lit(""))), " "
            )
            for side in "ab"
        }
    )
    words = [col("words_a"), col("words_b")]
    concatenated = [array_join(side, "") for side in words]
    initials = [
        array_join(transform(side, lambda word: substring(word, 1, 1)), "")
        for side in words
    ]
    long_words = [
        sort_array(F.filter(side, lambda word: length(word) > 2)) for side in words
    ]
    n_members = [size(members(coalesce(f"name_{side}", lit("")))) for side in "ab"]
    prefix_matches = zip_with(
        *words, lambda a, b: coalesce(a.startswith(b) | b.startswith(a), lit(False))
    )

    features = [
        *(col("edits").between(0, limit) for limit in range(MAX_EDITS + 1)),
        array_min(prefix_matches) & (concatenated[0] != "") & (concatenated[1] != ""),
        (concatenated[0] == initials[1]) | (concatenated[1] == initials[0]),
        (long_words[0] == long_words[1]) & (size(long_words[0]) > 0),
        initials[0] == initials[1],
        n_members[0] == n_members[1],
        arrays_overlap(*long_words),
        greatest(*map(length, concatenated)) <= MAX_ABBREVIATION_LENGTH,
    ]
    pairs = pairs.withColumn("edits", levenshtein(*concatenated, MAX_EDITS))
    return pairs.withColumn("features", array(*features).cast("array<double>")).drop(
        "words_a", "words_b", "edits"
    )


@dataclass(frozen=True)
class NameMatcher:
    """A logistic regression model over name pair features. An untrained model scores every pair 0.5."""

    weights: tuple[float, ...] = ()
    intercept: float = 0.0

    @classmethod
    def fit(cls, label_counts: DataFrame) -> "NameMatcher":
        """Train on ``features`` and the ``same_org`` label, weighted by the ``count`` of pairs per combination."""
        if label_counts.isEmpty():
            return cls()
        label = col("same_org").cast("double")
        training = label_counts.withColumns(
            {"features": array_to_vector(col("features")), "label": label}
        )
        model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
            training
        )
        return cls(tuple(map(float, model.coefficients.toArray())), model.intercept)

    def score(self, features: Column) -> Column:
        """Return the predicted probability that two names refer to the same organization."""
        logit = sum(
            (features[n] * weight for n, weight in enumerate(self.weights)),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-logit))


def score_pairs(pairs: DataFrame, n_folds: int = 3) -> DataFrame:
    """Score every pair out of fold, using a model that was not trained on any label for that name pair.

    Folds are assigned by hashing the sorted names, so duplicate and reversed pairs share a fold. Pairs
    with identical features are aggregated before training, which makes each iteration very cheap.
    """
    names = sort_array(
        array(*(coalesce(name, lit("")) for name in ("name_a", "name_b")))
    )
    fold = pmod(xxhash64(names), lit(n_folds)).alias("fold")
    featurized = materialize(
        with_features(pairs).select("pair_id", "same_org", "features", fold)
    )
    label_counts = materialize(
        featurized.dropna(subset="same_org")
        .groupBy("fold", "features", "same_org")
        .count()
    )
    fit_tasks = (
        partial(NameMatcher.fit, label_counts.filter(col("fold") != n))
        for n in range(n_folds)
    )
    matchers = run_concurrently(pairs.sparkSession, fit_tasks)
    scores = (
        when(col("fold") == n, matcher.score(col("features")))
        for n, matcher in enumerate(matchers)
    )
    scored = featurized.select("pair_id", "same_org", coalesce(*scores).alias("score"))
    return scored.withColumn("predicted", col("score") >= 0.5)


def _collect_normalized_texts(spellings: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each normalized ``text`` with its ``n_cells``, once per ``spelling`` that maps to it."""
    texts = [
        count_party_records(spellings).select(
            lit("organization"), "party_pid", "n_records", lit(False)
        ),
        headers.groupBy(lit("header"), "measure").agg(
            F.sum("n_cells"), bool_or("is_electorate")
        ),
    ]
    texts = union_all(df.toDF("rule_set", "text", "n_cells", "is_term") for df in texts)
    spelling_mappings = [
        texts.select("rule_set", "text", "text"),
        spellings.select(lit("organization"), "org_nid", "raw_name"),
        headers.select(lit("header"), "measure", "raw_header"),
    ]
    return union_all(
        df.toDF("rule_set", "text", "spelling") for df in spelling_mappings
    ).join(texts, ["rule_set", "text"])


def _find_typo_variants(normalized_texts: DataFrame) -> DataFrame:
    """For each text, find the highest-priority other text with a spelling within one typo of one of its own.

    Rows are numbered in ascending priority, so the join on signatures carries only row numbers instead of strings.
    """
    keyed = normalized_texts.withColumns(
        {"key": spelling_key(col("spelling")), "brevity": -length("text")}
    )
    ranked = with_row_number(
        keyed.filter("key <> ''"),
        ["is_term", "n_cells", "brevity", "text", "key", "spelling"],
    )
    # Include the digits in the blocking key: names with different numbers are distinct names, not typos.
    blocking_keys = ranked.select(
        "number",
        xxhash64("rule_set", regexp_replace("key", r"\P{Nd}+", "")).alias("kind"),
    )
    signatures = materialize(
        typo_signatures(ranked, "number", "key", MIN_TYPO_LENGTH).join(
            blocking_keys, "number"
        )
    )
    top_per_signature = signatures.groupBy("signature", "kind").agg(
        F.max("number").alias("usual_number")
    )
    matches = join_group_stats(
        signatures, top_per_signature, ["signature", "kind"]
    ).filter("number <> usual_number")
    canonical_texts = ranked.selectExpr(
        "number AS usual_number", "struct(n_cells, text, key, spelling) AS usual"
    )
    pairs = matches.select("number", "usual_number").distinct().join(ranked, "number")

    has_same_key = col("key") == col("usual.key")
    min_ratio = when(
        length("key") <= MAX_ABBREVIATION_LENGTH, ABBREVIATION_FREQUENCY_RATIO
    ).otherwise(TYPO_FREQUENCY_RATIO)
    is_rare = col("n_cells") * min_ratio <= col("usual.n_cells")
    suggestion = struct(
        col("usual.text").alias("new_text"),
        when(has_same_key, "formatting").otherwise("typo").alias("evidence"),
        col("spelling").alias("name_a"),
        col("usual.spelling").alias("name_b"),
    )
    return (
        join_group_stats(pairs, canonical_texts, ["usual_number"])
        .filter(
            (col("text") != col("usual.text"))
            & ~col("is_term")
            & (has_same_key | is_rare)
        )
        .groupBy("rule_set", col("text").alias("old_text"), "n_cells")
        .agg(
            max_by(suggestion, struct(has_same_key, "usual_number", suggestion)).alias(
                "offer"
            )
        )
        .select("rule_set", "old_text", "n_cells", "offer.*")
    )


def _filter_confident_variants(variants: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep variants with a matcher ``confidence`` of at least 0.5, unless most labels for the pair are negative."""
    labelled_pairs = pairs.dropna(subset="same_org")
    matcher = NameMatcher.fit(
        materialize(
            with_features(labelled_pairs).groupBy("features", "same_org").count()
        )
    )
    names = sort_array(array(upper("name_a"), upper("name_b"))).alias("names")
    support = labelled_pairs.groupBy(names).agg(
        avg(col("same_org").cast("int")).alias("support")
    )
    scored = with_features(variants).select(
        "*", names, matcher.score(col("features")).alias("confidence")
    )
    return materialize(
        scored.join(support.filter("support < 0.5"), "names", "left_anti")
    ).filter("confidence >= 0.5")


def suggest_rules(
    spellings: DataFrame, headers: DataFrame, pairs: DataFrame, rulebook: Rulebook
) -> DataFrame:
    """Suggest rules to append to the manually maintained ones, ranked by the number of cells they fix.

    Each rule rewrites a formatting variant or typo of a party name or header to its canonical form.
    A suggestion is dropped if the matcher scores it below 0.5 or most labels for the pair are negative.
    Since rules replace substrings, it is also dropped if its old text occurs inside any other name
    or header, or if another suggestion rewrites its new text. Any subset is therefore safe to apply.
    """
    normalized_texts = materialize(
        _collect_normalized_texts(materialize(spellings), materialize(headers))
    )
    suggestions = _filter_confident_variants(
        _find_typo_variants(normalized_texts), pairs
    )
    substring_conflicts = find_contained_texts(
        suggestions.select("old_text"), normalized_texts.select("text").distinct()
    )
    rewritten_texts = suggestions.select("rule_set", col("old_text").alias("new_text"))
    safe_rules = (
        suggestions.join(substring_conflicts.toDF("old_text"), "old_text", "left_anti")
        .join(rewritten_texts, ["rule_set", "new_text"], "left_anti")
        .select("rule_set", "old_text", "new_text", "evidence", "n_cells", "confidence")
    )
    ranked = with_row_number(
        safe_rules.withColumn("rank", -col("n_cells")),
        ["rank", "rule_set", "old_text"],
        start=1,
    )
    rule_no = max(
        (rule.rule_no for rule in rulebook.rules), default=0
    ) + RULE_NO_STEP * col("number")
    return ranked.select(rule_no.alias("rule_no"), *safe_rules.columns)
