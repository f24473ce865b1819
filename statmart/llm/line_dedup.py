"""Remove near-duplicate lines across a corpus using an exact set-similarity join in Spark SQL.

With each line's words sorted from rare to common, two similar lines must share a word early in both (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). Only these *prefixes* are joined, with length, position
and bit-signature filters that produce no false negatives. The remaining candidates are verified on the actual words.

One earlier match is enough to remove a line, so a cluster of similar lines never has to be expanded into all pairs:

1. Deduplicate identical lines, keeping the first occurrence.
2. Semi-join to keep the prefix entries that have any candidate match. The output is never larger than the input.
3. Verify each candidate line against the first line indexed under the same word, which resolves large clusters.
4. Compare only the unresolved lines with all their earlier candidates.
"""

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from statmart.llm.corpus import (
    join_decisions,
    document_key,
    evaluate_once,
    read_documents,
    text_or_empty,
)
from statmart.operators.joins import (
    HotKeys,
    lookup_join,
    get_max_rows_per_key,
    salted_join,
)
from statmart.operators.rows import union_batches, with_computed_once
from statmart.session import setting
from statmart.sources.scratch import cached, materialize, materialize_step
from statmart.sources.storage import input_bytes

_OTHER_WHITESPACE = "\t\v\f\r"
_FAST_MAP_BITS_CONF_KEY = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
_MAX_BUCKET_BITS = 18
_BYTES_PER_RARITY_BUCKET = 256
_MAX_ENTRIES_PER_WORD = 20_000
_WORDS_PER_EXTRA_MATCH = 64
_WORDS_FOR_WIDE_SIGNATURE = 72

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM documents
), sets AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
        list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM lines
), entries AS (
    SELECT place, len(words) AS size, unnest(words) AS word FROM sets
), later AS (
    SELECT DISTINCT a.place
    FROM entries a JOIN entries b ON a.word = b.word AND b.place < a.place
    GROUP BY a.place, b.place, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (later.place IS NULL), '') AS text,
        count(later.place) AS n_removed
    FROM sets LEFT JOIN later ON sets.place = later.place
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed, 0) AS n_removed FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def find_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the `document` key and zero-based `line_no` of each line matching an earlier line, even a removed one.

    Lines are split on line feeds and ordered by document. Two lines match if the Jaccard similarity of their word sets,
    including case and punctuation, is at least `threshold`. Blank lines never match. Rows with the same id and text are
    treated as one document and don't match each other. Exact duplicates are identified by two 64-bit hashes; every
    other match is verified on the text.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    with cached(_hash_lines(docs)) as hashed_lines:
        lines = materialize_step(
            docs.sparkSession,
            lambda: _compute_line_signatures(hashed_lines, min_jaccard),
        )
    candidate_entries = materialize(_filter_candidate_entries(lines, min_jaccard))
    # A match only guarantees as many entries as its shorter line requires, so use the shortest possible match's bound.
    min_entries = _required_prefix_matches(
        _ceil_multiply(col("size"), min_jaccard), min_jaccard
    )
    candidates = (
        candidate_entries.groupBy("line", "size")
        .count()
        .filter(col("count") >= min_entries)
    )
    candidates = materialize(
        lookup_join(
            lines.select("line", "place"),
            materialize(candidates),
            ["line"],
            "left_semi",
        )
    )
    entries = materialize(lookup_join(candidate_entries, candidates, ["line"], "inner"))
    texts = materialize(_fetch_candidate_texts(docs, candidates))

    hot_keys = HotKeys.find(
        entries, ["word"], _get_max_entries_per_word(docs.sparkSession), ["line"]
    )
    first_entries = (
        entries.groupBy("word")
        .agg(min_by(struct(*entries.columns), "place").alias("entry"))
        .select("entry.*")
    )
    first_pass_matches = materialize(
        _verify_candidates(
            hot_keys.spread(entries),
            hot_keys.copy(first_entries),
            hot_keys.columns,
            texts,
            min_jaccard,
        )
    )
    unresolved = lookup_join(
        entries, first_pass_matches.select("line"), ["line"], "left_anti"
    )
    second_pass_matches = _verify_candidates(
        hot_keys.copy(unresolved),
        hot_keys.spread(entries),
        hot_keys.columns,
        texts,
        min_jaccard,
    )
    return union_batches(
        [lines.filter(isnull("size")), first_pass_matches, second_pass_matches]
    ).select("place.*")


def remove_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove the lines found by `find_duplicate_lines` from `text`, listing their original numbers in `removed_lines`.

    Null text stays null, and text with every line removed becomes empty. Duplicate rows get the same result.
    """
    rows = _strip_duplicate_lines(docs, threshold)
    return rows.select(
        col("row").withField("removed_lines", col("removed")).alias("row")
    ).select("row.*")


def drop_duplicate_lines_and_emptied_docs(
    docs: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate like `remove_duplicate_lines`, but add no column and drop documents left blank by the removal."""
    rows = _strip_duplicate_lines(docs, threshold)
    return rows.filter((F.size("removed") == 0) | col("row.text").rlike(r"\S")).select(
        "row.*"
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text after near-duplicate line removal, and the number of lines removed."""
    deduplicated = remove_duplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "text", F.size("removed_lines").cast("bigint").alias("n_removed")
    )


def _strip_duplicate_lines(docs: DataFrame, threshold: float) -> DataFrame:
    def find_lines_to_remove() -> DataFrame:
        return (
            find_duplicate_lines(docs, threshold)
            .groupBy("document")
            .agg(collect_list("line_no").alias("removed"))
        )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), F.size(lines) - 1), col("removed")
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    rows = join_decisions(
        docs, materialize_step(docs.sparkSession, find_lines_to_remove)
    )
    text = when(isnull("removed"), col("row.text")).otherwise(
        evaluate_once(split("row.text", "\n"), rebuild_text)
    )
    return with_computed_once(rows, text=text).select(
        col("row").withField("text", col("text")).alias("row"),
        sort_array(coalesce("removed", array())).alias("removed"),
    )


def _split_lines(text: Column) -> Column:
    """Split text into lines, normalising other whitespace to spaces. Words can then be split on one character, which
    is much faster than a regex. The `contains` check comes first because it is far cheaper than `replace`.
    """
    has_other_whitespace = reduce(
        or_, (text.contains(char) for char in _OTHER_WHITESPACE)
    )
    normalised = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), _OTHER_WHITESPACE, text
    )
    return split(when(has_other_whitespace, normalised).otherwise(text), "\n")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's location (`place`), its digests and the 32-bit `hashes` of its distinct words.

    Words are deduplicated before hashing, so colliding words still count separately and can only add candidates.
    """
    keyed_docs = with_computed_once(
        docs.select("doc_id", "text"), document=document_key()
    )
    lines = keyed_docs.select(
        "document",
        posexplode_outer(_split_lines(text_or_empty())).alias("line_no", "text"),
    )
    words = array_except(split("text", " "), array(lit("")))
    return lines.filter(trim("text") != "").select(
        struct("document", "line_no").alias("place"),
        xxhash64("text").alias("digest"),
        xxhash64(lit("\n"), "text").alias("more_digest"),
        transform(words, lambda word: F.hash(word)).alias("hashes"),
    )


def _build_word_rarity_masks(lines: DataFrame, bucket_bits: int) -> Column:
    """Build an array with one XOR mask per bucket, where word hashes are bucketed by their leading `bucket_bits` bits.

    Applying the mask replaces those bits with the bucket's frequency rank across all lines, rarest first. Any word
    order gives the exact result, but rarest first yields the fewest candidates. The array is sent to every task, which
    avoids shuffling words to join them with their counts. It is at most 1 MiB.
    """
    spark = lines.sparkSession
    n_buckets = 1 << bucket_bits

    def pack(high: Column, low: Column) -> Column:
        return shiftleft(high, bucket_bits) + low

    def unpack_low(packed: Column) -> Column:
        return packed.bitwiseAND(n_buckets - 1)

    def build_mask(bucket_and_rank: Column, bucket: Column) -> Column:
        signed_rank = unpack_low(bucket_and_rank).cast("int") - n_buckets // 2
        return shiftleft(signed_rank.bitwiseXOR(bucket), 32 - bucket_bits)

    buckets = lines.select(explode("hashes").alias("id")).withColumn(
        "id", shiftrightunsigned("id", 32 - bucket_bits)
    )
    counts = buckets.union(spark.range(n_buckets)).groupBy("id").count()
    sorted_buckets = counts.agg(
        sort_array(collect_list(pack(col("count"), col("id")))).alias("buckets")
    )
    ranks = sort_array(
        transform(
            "buckets",
            lambda count_and_bucket, rank: pack(unpack_low(count_and_bucket), rank),
        )
    )
    # Counting is much faster if all buckets fit in the aggregation's first-level hash map.
    with setting(spark, _FAST_MAP_BITS_CONF_KEY, str(_MAX_BUCKET_BITS + 1)):
        return materialize(
            sorted_buckets.select(transform(ranks, build_mask).alias("rarity"))
        ).scalar()


def _compute_line_signatures(
    hashed_lines: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return each line's `line` id and `place`, plus its `size`, `prefix` and signature (null for exact duplicates).

    Each word toggles one of 128 bits. `folded` is the XOR of both halves; `upper` is one half, kept for long lines only.
    A prefix entry is a word hash, remapped so that rare words sort first.
    """
    bucket_bits = min(
        max(input_bytes(hashed_lines) // _BYTES_PER_RARITY_BUCKET, 1).bit_length(),
        _MAX_BUCKET_BITS,
    )

    # Spark interprets these for every word, so keep them cheap. Shifting a long uses only the hash's low six bits.
    def sort_key(word_hash: Column) -> Column:
        return coalesce(
            col("rarity")[shiftrightunsigned(word_hash, 32 - bucket_bits)].bitwiseXOR(
                word_hash
            ),
            lit(0),
        )

    def toggle_bit(signature: Column, word_hash: Column) -> Column:
        return signature.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), word_hash)
        )

    def toggle_upper_bit(signature: Column, word_hash: Column) -> Column:
        return call_function(
            "if", word_hash < 0, toggle_bit(signature, word_hash), signature
        )

    lines = lookup_join(
        hashed_lines, _find_first_occurrences(hashed_lines), ["digest", "more_digest"]
    )
    is_first_occurrence = isnull("first") | (col("place") == col("first"))
    size = F.size("hashes")
    empty_signature = lit(0).cast("bigint")
    prefix_length = (
        size
        - _ceil_multiply(size, min_jaccard)
        + _required_prefix_matches(size, min_jaccard)
    )
    signature_columns = {
        "size": size,
        "prefix": F.slice(
            sort_array(transform("hashes", sort_key)), 1, prefix_length.cast("int")
        ),
        "folded": aggregate("hashes", empty_signature, toggle_bit),
        "upper": when(
            size >= _WORDS_FOR_WIDE_SIGNATURE,
            aggregate("hashes", empty_signature, toggle_upper_bit),
        ),
    }
    # A subquery cannot be written inside a higher-order function. It is used only once, so the optimiser inlines it.
    lines = lines.withColumn(
        "rarity",
        _build_word_rarity_masks(lines.filter(is_first_occurrence), bucket_bits),
    )
    signatures = lines.select(
        "place",
        *(
            when(is_first_occurrence, value).alias(name)
            for name, value in signature_columns.items()
        ),
    )
    return signatures.select(monotonically_increasing_id().alias("line"), "*")


def _find_first_occurrences(lines: DataFrame) -> DataFrame:
    """Materialize the `first` location of each line with exact duplicates. Prefilter by count, which is far cheaper."""
    duplicate_digests = materialize(lines.groupBy("digest").count().filter("count > 1"))
    occurrences = lookup_join(lines, duplicate_digests, ["digest"], "left_semi")
    return materialize(
        occurrences.groupBy("digest", "more_digest").agg(F.min("place").alias("first"))
    )


def _ceil_multiply(count: Column, ratio: Fraction) -> Column:
    scaled = count.cast("bigint") * ratio.numerator + (ratio.denominator - 1)
    return call_function("div", scaled, lit(ratio.denominator))


def _required_prefix_matches(size: Column, min_jaccard: Fraction) -> Column:
    """Return the overlap k required of prefixes extended by k - 1 words. This prunes long lines, whose signatures
    are not selective (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012)."""
    return _ceil_multiply(size, min(min_jaccard, Fraction(1, _WORDS_PER_EXTRA_MATCH)))


def _is_candidate_pair(min_jaccard: Fraction) -> Column:
    """Filter a word's `own` and `other` entries. True matches pass on their first `_required_prefix_matches` shared words."""
    size = col("own.size").cast("bigint")
    other_size = col("other.size").cast("bigint")
    min_size = least(size, other_size)
    total_size = size + other_size
    folded_diff = expr("own.folded ^ other.folded")
    upper_diff = expr("own.upper ^ other.upper")

    def is_within_bound(hamming_distance: Column) -> Column:
        return hamming_distance * (
            min_jaccard.denominator + min_jaccard.numerator
        ) <= total_size * (min_jaccard.denominator - min_jaccard.numerator)

    min_suffix_size = least(
        size - col("own.position"), other_size - col("other.position")
    )
    return (
        is_within_bound(bit_count(folded_diff))
        & (
            min_size * min_jaccard.denominator
            >= greatest(size, other_size) * min_jaccard.numerator
        )
        & is_within_bound(
            total_size
            - 2
            * (min_suffix_size + _required_prefix_matches(min_size, min_jaccard) - 1)
        )
        & coalesce(
            is_within_bound(
                bit_count(upper_diff) + bit_count(upper_diff.bitwiseXOR(folded_diff))
            ),
            lit(True),
        )
    )


def _get_max_entries_per_word(spark: SparkSession) -> int:
    return min(_MAX_ENTRIES_PER_WORD, get_max_rows_per_key(spark))


def _filter_candidate_entries(lines: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Keep the prefix entries that form a candidate pair with another line. Entries for hot keys bypass the filter."""
    entries = lines.select(
        "line",
        "size",
        "folded",
        "upper",
        posexplode("prefix").alias("position", "word"),
    )
    # These columns are never null. Marking them non-nullable lets Spark skip null checks on every pair.
    entries = entries.fillna(0, ["line", "size", "folded", "word"])
    hot_words = HotKeys.find(
        entries, ["word"], _get_max_entries_per_word(lines.sparkSession)
    ).pieces
    non_hot_entries = (
        entries
        if hot_words is None
        else lookup_join(entries, hot_words.select("word"), ["word"], "left_anti")
    )
    join_condition = (
        expr("own.word = other.word")
        & _is_candidate_pair(min_jaccard)
        & expr("own.line != other.line")
    )
    candidate_entries = non_hot_entries.alias("own").join(
        non_hot_entries.alias("other").hint("merge"), join_condition, "left_semi"
    )
    if hot_words is None:
        return candidate_entries
    return candidate_entries.unionByName(
        lookup_join(entries, hot_words.select("word"), ["word"], "left_semi")
    )


def _fetch_candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fetch the `text` of each candidate `line` by rereading its document."""
    candidates_by_doc = candidates.groupBy("place.document").agg(
        collect_list(struct("line", "place.line_no")).alias("wanted")
    )
    rows = join_decisions(
        docs.select("doc_id", "text"), materialize(candidates_by_doc), "inner"
    )
    rows = with_computed_once(rows, lines=_split_lines(col("row.text"))).select(
        "lines", inline("wanted")
    )
    return rows.select("line", col("lines")[col("line_no")].alias("text"))


def _verify_candidates(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    texts: DataFrame,
    min_jaccard: Fraction,
) -> DataFrame:
    """Return the `line` and `place` of each line in `left` with a verified match to an earlier line in `right`."""
    joined = (
        left.alias("own")
        .join(right.alias("other"), join_keys)
        .filter(_is_candidate_pair(min_jaccard) & expr("other.place < own.place"))
    )
    pairs = joined.selectExpr(
        "own.line",
        "own.place",
        "own.size",
        "other.line AS other_line",
        "other.size AS other_size",
    )
    pairs = pairs.groupBy(*pairs.columns).count()
    pairs = materialize(
        pairs.filter(
            col("count")
            >= _required_prefix_matches(least("size", "other_size"), min_jaccard)
        )
    )
    left_texts = lookup_join(texts, pairs, ["line"], "left_semi")
    right_texts = lookup_join(
        texts.toDF("other_line", "other_text"), pairs, ["other_line"], "left_semi"
    )
    text_pairs = salted_join(pairs, right_texts, ["other_line"], split_by=["line"])
    text_pairs = salted_join(
        text_pairs, left_texts, ["line"], sized_by=pairs, split_by=["other_line"]
    )
    intersection_size = F.size(
        array_remove(array_intersect(split("text", " "), split("other_text", " ")), "")
    )
    union_size = col("size") + col("other_size") - col("shared")
    matches = with_computed_once(text_pairs, shared=intersection_size).filter(
        col("shared") >= _ceil_multiply(union_size, min_jaccard)
    )
    return matches.select("line", "place").distinct()
