"""Detect licence notices with a trained paragraph classifier. The scan uses only Spark SQL.

A multinomial logistic regression on binary unigram and bigram features assigns each paragraph a licence family or
`unknown`. A prediction is confirmed only if the paragraph also contains most of one of that family's templates. Notices
may be hard-wrapped, so spans of adjacent paragraphs are scored too. Text is never shuffled: only a paragraph's length
and the feature ids of its known n-grams are, and only if it could be part of a notice.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exists,
    exp,
    explode,
    explode_outer,
    expr,
    flatten,
    forall,
    get,
    greatest,
    inline_outer,
    lit,
    ln,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from statmart.llm.corpus import (
    document_key,
    evaluate_once,
    read_documents,
    text_or_empty,
)
from statmart.llm.licence_notices import UNKNOWN, build_labelled_paragraphs
from statmart.operators.joins import lookup_join
from statmart.operators.rows import create_literal_df, with_computed_once
from statmart.session import run_concurrently
from statmart.sources.scratch import materialize

# English stop words. N-grams made up entirely of these are excluded from the features.
_STOP_WORDS = (
    "a an and are as at be been by do for from has have in is it its of on or that the they this to was were with"
).split()
_N_VARIANTS = 4
_CALIBRATION_ONE_IN = 5
_WORD_MUTATION_ONE_IN = 12
# Sentinel feature ids for stop-word bigrams and other out-of-vocabulary bigrams.
_FUNCTION_PAIR, _UNKNOWN_PAIR = -1, -2


@dataclass(frozen=True)
class LicenceModel:
    """A trained licence classifier: the `families`, their `intercepts` and two materialized tables.

    `weights` maps each `gram` to its `feature` id and per-family `weights`. `templates` maps each `family` to the
    feature ids of each of its templates. `most_words` is the word count of the longest template.
    """

    families: Sequence[str]
    intercepts: Sequence[float]
    weights: DataFrame
    templates: DataFrame
    most_words: int
    temperature: float = 1.0
    unknown_shift: float = 0.0


def train_licence_model(
    spark: SparkSession,
    paragraphs: DataFrame | None = None,
    max_features: int = 20_000,
    reg_param: float = 1e-4,
) -> LicenceModel:
    """Train on `paragraphs` (`family`, `text`), which default to the built-in notices. Rows with nulls are ignored.

    Each paragraph is augmented with variants that mask some words, and with `unknown` examples that keep every second
    word. A separate fit holds out a fifth of the paragraphs to calibrate the temperature and the unknown class's bias.
    """
    if paragraphs is None:
        paragraphs = create_literal_df(
            spark, build_labelled_paragraphs(), {"family": "string", "text": "string"}
        )
    examples = materialize(
        _build_examples(paragraphs.select("family", "text").dropna())
    )
    families = [
        UNKNOWN,
        *sorted(
            {row.family for row in examples.select("family").distinct().collect()}
            - {UNKNOWN}
        ),
    ]
    if len(families) < 2:
        raise ValueError("The paragraphs must show at least one licence family")
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", binary=True, vocabSize=max_features
    ).fit(examples)
    label = array_position(lit(families), col("family")) - 1
    vectors = vectorizer.transform(examples).withColumn("label", label.cast("int"))
    estimator = LogisticRegression(
        family="multinomial", regParam=reg_param, standardization=False, maxIter=60
    )
    fit_tasks = (
        partial(estimator.copy().fit, train_df)
        for train_df in (vectors.filter("NOT held_back"), vectors)
    )
    calibration_model, full_model = run_concurrently(spark, *fit_tasks)

    gram_weights = zip(
        vectorizer.vocabulary, full_model.coefficientMatrix.toArray().T.tolist()
    )
    rows = [
        (gram, feature_id, weights)
        for feature_id, (gram, weights) in enumerate(gram_weights)
    ]
    weights = materialize(
        create_literal_df(
            spark,
            rows,
            {"gram": "string", "feature": "int", "weights": "array<double>"},
        )
    )
    originals = examples.filter((col("variant") == 0) & (col("family") != UNKNOWN))
    templates = originals.select(
        "family", "grams", explode("grams").alias("gram")
    ).join(weights, "gram")
    templates = templates.groupBy("family", "grams").agg(
        collect_set("feature").alias("template")
    )
    templates = materialize(
        templates.groupBy("family").agg(collect_list("template").alias("templates"))
    )
    [max_words] = (
        paragraphs.filter(col("family") != UNKNOWN)
        .agg(F.max(size(_words(col("text")))))
        .first()
    )
    model = LicenceModel(
        families,
        full_model.interceptVector.toArray().tolist(),
        weights,
        templates,
        max_words,
    )
    holdout = calibration_model.transform(vectors.filter("held_back"))
    return _calibrate_model(
        model,
        holdout.select("label", vector_to_array(col("rawPrediction")).alias("logits")),
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_containment: float = 0.7,
    separator: str = "\n",
) -> DataFrame:
    """Return one row per document with its `doc_id`, most likely confirmed `licence` and all confirmed `notices`.

    Each notice has a zero-based `paragraph` index, a `family`, that family's `probability` and a `containment`: the
    fraction of the closest template's n-grams found in the paragraph. `separator` is the regex that splits paragraphs.
    The licence is `unknown` if there is no notice, e.g. for null or empty text. Ties go to the earliest notice.
    `n_unconfirmed` counts paragraphs flagged by the classifier but not confirmed by a template. Rows with the same id
    and text are treated as one document.

    A notice may span any number of paragraphs, but cannot cross one that is blank or matches no known wording.
    It is reported once, at the index of its first paragraph.
    """

    def score_template(template: Column) -> Column:
        n_matched = size(array_intersect(template, "features"))
        boundaries_match = forall(
            "seams",
            lambda bigram: (bigram == _FUNCTION_PAIR)
            | array_contains(template, bigram),
        )
        return struct(
            (n_matched / size(template)).alias("containment"),
            boundaries_match.alias("seamless"),
            n_matched.alias("held"),
        )

    predictions = _predict_families(
        _build_paragraph_spans(
            _extract_paragraph_features(docs, model, separator), model.most_words
        ),
        model,
    )
    predictions = lookup_join(predictions, model.templates, ["family"])
    predictions = with_computed_once(
        predictions, fit=array_max(transform("templates", score_template))
    ).select("*", "fit.*")
    is_candidate = (col("family") != UNKNOWN) & (col("probability") >= min_probability)
    is_confirmed = is_candidate & (col("containment") >= min_containment)
    # A span outranks its parts only if its template covers every paragraph boundary, so adjacent notices stay separate.
    sort_keys = when(col("seamless"), -col("held")).otherwise(0).alias("rank"), size(
        "seams"
    ).alias("n_seams")
    span = struct(
        *sort_keys,
        "last",
        struct("paragraph", "family", "probability", "containment").alias("notice"),
    )
    detections = predictions.groupBy("document").agg(
        _drop_overlapping_spans(
            sort_array(collect_list(when(is_confirmed, span)))
        ).alias("spans"),
        collect_list(
            when(is_candidate & ~is_confirmed & (size("seams") == 0), col("paragraph"))
        ).alias("doubtful"),
    )
    covered_paragraphs = flatten(
        transform("spans", lambda s: sequence(s.notice.paragraph, s.last))
    )
    scored_notices = transform(
        "spans.notice", lambda x: struct(x.probability, -x.paragraph, x.alias("notice"))
    )
    return detections.select(
        "document.doc_id",
        coalesce(array_max(scored_notices).notice.family, lit(UNKNOWN)).alias(
            "licence"
        ),
        sort_array("spans.notice").alias("notices"),
        size(array_except("doubtful", covered_paragraphs))
        .cast("bigint")
        .alias("n_unconfirmed"),
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence family, the supporting evidence and all families detected in it."""
    detections = scan_licences(
        read_documents(spark, data_dir), train_licence_model(spark)
    )
    return detections.select(
        "doc_id",
        "licence",
        array_max("notices.probability").alias("probability"),
        array_join(sort_array(array_distinct("notices.family")), ", ").alias(
            "families"
        ),
        size("notices").cast("bigint").alias("n_notices"),
        "n_unconfirmed",
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _ngrams_at(words: Column, word: Column, index: Column) -> Column:
    """Return the unigram and bigram starting at `index`. The bigram is null for the last word."""
    return array(word, concat(word, lit(" "), get(words, index + 1)))


def _build_examples(paragraphs: DataFrame) -> DataFrame:
    """Build augmented examples with `family`, `variant`, informative `grams` and the holdout flag `held_back`."""
    variant, words = col("variant"), col("words")

    def maybe_mask_word(word: Column, index: Column) -> Column:
        is_masked = (variant > 0) & (
            pmod(xxhash64("text", variant, index), _WORD_MUTATION_ONE_IN) == 0
        )
        return when(~is_masked & (~col("scattered") | (index % 2 == variant % 2)), word)

    def is_informative(gram: Column) -> Column:
        return size(array_except(split(gram, " "), lit(_STOP_WORDS))) > 0

    variants = paragraphs.distinct().withColumn(
        "variant", explode(lit(list(range(_N_VARIANTS))))
    )
    variants = variants.withColumn("scattered", explode(lit([False, True]))).filter(
        "NOT scattered OR variant < 2"
    )
    variants = with_computed_once(
        variants, words=transform(_words(col("text")), maybe_mask_word)
    )
    grams = flatten(
        transform(words, lambda word, index: _ngrams_at(words, word, index))
    )
    return variants.select(
        when(col("scattered"), UNKNOWN).otherwise(col("family")).alias("family"),
        "variant",
        F.filter(array_compact(grams), is_informative).alias("grams"),
        (pmod(xxhash64("text"), _CALIBRATION_ONE_IN) == 0).alias("held_back"),
    )


def _calibrated_softmax(
    logits: Column, temperature: Column, unknown_shift: Column
) -> Column:
    adjusted = transform(
        logits,
        lambda logit, i: logit / temperature
        + when(i == 0, unknown_shift).otherwise(0.0),
    )
    exp_logits = transform(
        adjusted, lambda logit: exp(logit - array_max(logits) / temperature)
    )
    return aggregate(
        exp_logits,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(exp_logits, lambda x: x / total),
    )


def _calibrate_model(model: LicenceModel, holdout: DataFrame) -> LicenceModel:
    """Grid-search the temperature and unknown-class logit shift that minimise log loss on the holdout set."""
    grid = holdout.withColumn(
        "temperature", explode(lit([math.sqrt(2) ** step for step in range(-5, 4)]))
    )
    grid = grid.withColumn(
        "unknown_shift", explode(lit([float(step) for step in range(-4, 5)]))
    )
    label_probability = get(
        _calibrated_softmax(col("logits"), col("temperature"), col("unknown_shift")),
        "label",
    )
    losses = grid.groupBy("temperature", "unknown_shift").agg(
        (-avg(ln(label_probability))).alias("loss")
    )
    best_params = (
        losses.dropna()
        .orderBy("loss", "temperature", "unknown_shift")
        .drop("loss")
        .first()
    )
    return replace(model, **best_params.asDict()) if best_params else model


def _extract_paragraph_features(
    docs: DataFrame, model: LicenceModel, separator: str
) -> DataFrame:
    """Extract each `paragraph`'s `features`, `n_words` and `seam`, the id of the bigram crossing into the next one.

    A paragraph without features is kept only if it ends in a stop word or is the first in its `document`.
    """

    def with_next_word(paragraphs: Column) -> Column:
        def build_entry(words: Column, index: Column) -> Column:
            next_word = get(get(paragraphs, index + 1), 0)
            return struct(
                index.alias("paragraph"),
                words.alias("words"),
                next_word.alias("next_word"),
            )

        return transform(paragraphs, build_entry)

    keyed_docs = with_computed_once(
        docs.select("doc_id", "text"), document=document_key()
    )
    paragraphs = evaluate_once(
        transform(split(text_or_empty(), separator), _words), with_next_word
    )
    rows = keyed_docs.select("document", inline_outer(paragraphs)).withColumn(
        "n_words", size("words")
    )
    rows = rows.select("*", posexplode_outer("words").alias("place", "word"))
    word = col("word")
    is_last = col("place") == col("n_words") - 1
    is_doc_start = (col("paragraph") == 0) & (coalesce("place", lit(0)) == 0)
    is_trailing_stop_word = is_last & word.isin(_STOP_WORDS)
    sentinel_id = when(
        is_trailing_stop_word & col("next_word").isin(_STOP_WORDS), _FUNCTION_PAIR
    )
    bigram = concat(
        word, lit(" "), coalesce(get("words", col("place") + 1), "next_word")
    )
    rows = rows.withColumns(
        {
            "needed": is_doc_start | is_trailing_stop_word,
            "is_last": is_last,
            "stand_in": sentinel_id,
        }
    )
    grams = posexplode_outer(array(word, bigram)).alias("is_pair", "gram")
    rows = rows.select(
        "document", "paragraph", "n_words", "needed", "is_last", "stand_in", grams
    )
    feature_rows = lookup_join(rows, model.weights.drop("weights"), ["gram"]).filter(
        "feature IS NOT NULL OR needed"
    )
    is_boundary = expr("is_last AND is_pair = 1")
    return feature_rows.groupBy("document", "paragraph", "n_words").agg(
        collect_set(when(~is_boundary, col("feature"))).alias("features"),
        coalesce(
            F.max(when(is_boundary, coalesce("feature", "stand_in"))),
            lit(_UNKNOWN_PAIR),
        ).alias("seam"),
    )


def _build_paragraph_spans(paragraphs: DataFrame, max_words: int) -> DataFrame:
    """Build spans of one or more paragraphs, `paragraph` to `last`, with `features` and boundary bigrams (`seams`).

    Spans are extended until their interior paragraphs alone reach the length of the longest template.
    """
    window = (
        Window.partitionBy("document").orderBy("paragraph").rangeBetween(0, max_words)
    )
    lookahead = collect_list(struct("paragraph", "n_words", "features", "seam")).over(
        window
    )

    def is_valid_span(n_boundaries: Column) -> Column:
        interior_lengths = F.slice(
            "ahead.n_words", 2, greatest(n_boundaries - 1, lit(0))
        )
        is_contiguous = (
            col("ahead")[n_boundaries]["paragraph"] == col("paragraph") + n_boundaries
        )
        return is_contiguous & (
            aggregate(interior_lengths, lit(0), lambda acc, x: acc + x) < max_words
        )

    def build_span(n_boundaries: Column) -> Column:
        boundary_bigrams = F.slice("ahead.seam", 1, n_boundaries)
        paragraph_features = flatten(F.slice("ahead.features", 1, n_boundaries + 1))
        features = array_union(
            paragraph_features, F.filter(boundary_bigrams, lambda bigram: bigram >= 0)
        )
        return struct(
            (col("paragraph") + n_boundaries).alias("last"),
            boundary_bigrams.alias("seams"),
            features.alias("features"),
        )

    spans = transform(
        F.filter(sequence(lit(0), size("ahead") - 1), is_valid_span), build_span
    )
    return paragraphs.withColumn("ahead", lookahead).select(
        "document", "paragraph", inline_outer(spans)
    )


def _drop_overlapping_spans(spans: Column) -> Column:
    """Greedily select spans in order, skipping any that overlap one already selected."""

    def append_if_disjoint(acc: Column, span: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (other.notice.paragraph <= span.last) & (
                span.notice.paragraph <= other.last
            )

        return when(exists(acc, overlaps), acc).otherwise(concat(acc, array(span)))

    return aggregate(spans, F.slice(spans, 1, 0), append_if_disjoint)


def _predict_families(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    feature_weights = lookup_join(
        paragraphs.withColumn("feature", explode_outer("features")),
        model.weights,
        ["feature"],
    )
    logits = (
        coalesce(F.sum(col("weights")[i]), lit(0.0)) + intercept
        for i, intercept in enumerate(model.intercepts)
    )
    scored = feature_weights.groupBy(*paragraphs.columns).agg(
        array(*logits).alias("logits")
    )
    probabilities = _calibrated_softmax(
        col("logits"), lit(model.temperature), lit(model.unknown_shift)
    )
    scored = with_computed_once(scored, chances=probabilities).withColumn(
        "probability", array_max("chances")
    )
    argmax = array_position("chances", col("probability")).cast("int")
    return scored.withColumn(
        "family", element_at(lit(list(model.families)), argmax)
    ).drop("logits", "chances")
