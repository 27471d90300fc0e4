"""License notice detection: MinHash LSH over text windows finds candidates, and shingle containment verifies them."""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    floor,
    from_json,
    inline,
    least,
    lit,
    log2,
    max_by,
    md5,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from meterhouse.llm.documents import evaluate_once, select_id_and_text, tokenize_words
from meterhouse.llm.license_templates import TEMPLATES
from meterhouse.operators.joins import lookup_join
from meterhouse.sources.scratch import materialize

# Templates are capped because they are sent to every task, along with their shingles and bands.
MAX_TEMPLATE_CHARS = 1_000_000
MAX_TEMPLATES = 5_000

ROWS_PER_BAND = 2

# A notice can exceed its template's length by this factor (e.g. with names filled in) and still fit in one window.
_WINDOW_EXPANSION_FACTOR = 1.25


class _WindowScale(NamedTuple):
    """Window settings for templates of similar length. A window spans ``2 * stride`` shingles of ``width`` words."""

    width: int
    stride: int
    min_shared: int
    bands: int


def compute_num_bands(similarity: float, miss_probability: float) -> int:
    """Return the number of LSH bands that caps false negatives at ``miss_probability`` for this Jaccard similarity."""
    return (
        1
        if similarity >= 1
        else math.ceil(
            math.log(miss_probability) / math.log1p(-(similarity**ROWS_PER_BAND))
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return each row's ``doc_id``, its sorted ``licenses``, and the ``notices`` they were detected in.

    ``templates`` are (license, text) pairs. A text window matches a template if it contains at least
    ``min_containment`` of the template's shingles; a template shorter than one shingle must appear in full. Matching
    ignores case and punctuation. When matches overlap, the template with the highest containment is kept, with ties
    going to the longest. Each notice has ``start`` and exclusive ``end`` word offsets, ``license`` and ``containment``.

    Windows overlap by 50% and are sized from the templates, so every notice fits in one window with a known lower
    bound on similarity. The band count is derived from that bound to keep the false negative rate at or below
    ``miss_probability``. Shingles that appear in no template cannot increase containment and are dropped from windows,
    and windows are deduplicated before MinHashing.

    Null or empty text has no notices. Rows are scanned independently, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces empty output.
    """
    if (
        not 0 < len(templates) <= MAX_TEMPLATES
        or sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"Give 1 to {MAX_TEMPLATES} templates with at most {MAX_TEMPLATE_CHARS} characters in all"
        )
    templates_df = materialize(
        _shingle_templates(docs.sparkSession, templates, shingle_words)
    )
    scales = _build_window_scales(templates_df, min_containment, miss_probability)
    doc_hits = materialize(
        select_id_and_text(docs).select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            _find_template_shingles(col("text"), templates_df).alias("hits"),
        )
    )
    windows = materialize(_windows(doc_hits, scales))
    matches = _find_verified_matches(
        windows.select("content", "scale", "shingles").distinct(),
        templates_df,
        scales,
        min_containment,
    )
    notices = _deduplicate_overlapping_matches(
        lookup_join(
            windows.select("row", "content", "hits"), matches, ["content"], "inner"
        )
    )
    doc_notices = notices.groupBy("row").agg(
        sort_array(collect_list("notice")).alias("notices")
    )
    all_notices = coalesce(
        "notices", array().cast(doc_notices.schema["notices"].dataType)
    )
    return doc_hits.join(doc_notices, "row", "left").select(
        "doc_id",
        sort_array(array_distinct(all_notices["license"])).alias("licenses"),
        all_notices.alias("notices"),
    )


def _shingle_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], shingle_words: int
) -> DataFrame:
    raw_templates = spark.range(0, 1, 1, 1).select(
        posexplode(_typed_literal(templates, "array<array<string>>"))
    )
    words, width = col("words"), col("width")
    tokenized = raw_templates.select(
        col("pos").alias("template"),
        col("col")[0].alias("license"),
        tokenize_words(col("col")[1]).alias("words"),
    )
    starts = sequence(lit(1), size(words) - width + 1)
    shingles = array_distinct(
        transform(starts, lambda start: concat_ws(" ", F.slice(words, start, width)))
    )
    stride = F.pow(2, ceil(log2(floor(size(starts) * _WINDOW_EXPANSION_FACTOR)))).cast(
        "int"
    )
    with_width = tokenized.filter(size(words) > 0).withColumn(
        "width", least(size(words), lit(shingle_words))
    )
    return with_width.select(
        "template", "license", "width", stride.alias("stride"), shingles.alias("wanted")
    )


def _build_window_scales(
    templates_df: DataFrame, min_containment: float, miss_probability: float
) -> Column:
    """Build an array literal of the required window scales, each with enough bands for its smallest template."""
    scales = []
    for width, stride, min_size in sorted(
        templates_df.groupBy("width", "stride").agg(F.min(size("wanted"))).collect()
    ):
        min_shared = min_containment * min_size
        min_similarity = min_shared / (2 * stride + min_size - min_shared)
        scales.append(
            _WindowScale(
                width,
                stride,
                math.floor(min_shared),
                compute_num_bands(min_similarity, miss_probability),
            )
        )
    fields = ", ".join(f"{name} int" for name in _WindowScale._fields)
    return _typed_literal(
        [scale._asdict() for scale in scales], f"array<struct<{fields}>>"
    )


def _find_template_shingles(text: Column, templates_df: DataFrame) -> Column:
    """Return a (``position``, ``width``, ``shingle``) struct for each shingle that also appears in a template.

    Prefiltering on the first one or two words eliminates most positions before any shingle is built.
    """
    vocabulary = sorted(
        {
            shingle
            for (shingles,) in templates_df.select("wanted").collect()
            for shingle in shingles
        }
    )
    if not vocabulary:
        raise ValueError("The templates have no words")
    widths = sorted({shingle.count(" ") + 1 for shingle in vocabulary})

    def get_prefixes(n_words: int) -> list[str]:
        return sorted(
            {" ".join(shingle.split(" ")[:n_words]) for shingle in vocabulary}
        )

    def find_hits(words: Column) -> Column:
        def build_shingle(position: Column, width: int) -> Column:
            return concat_ws(" ", F.slice(words, position + 1, width))

        def build_hit(position: Column, width: int) -> Column:
            shingle = build_shingle(position, width)
            return struct(
                position.alias("position"),
                lit(width).alias("width"),
                shingle.alias("shingle"),
            )

        starts = array_compact(
            transform(words, lambda word, pos: when(word.isin(get_prefixes(1)), pos))
        )
        if widths[0] > 1:
            starts = F.filter(
                starts, lambda pos: build_shingle(pos, 2).isin(get_prefixes(2))
            )
        hits = flatten(
            transform(
                starts, lambda pos: array(*(build_hit(pos, width) for width in widths))
            )
        )
        return F.filter(hits, lambda hit: hit["shingle"].isin(vocabulary))

    return evaluate_once(tokenize_words(text), find_hits)


def _windows(doc_hits: DataFrame, scales: Column) -> DataFrame:
    """Return each row's sliding windows that contain enough template shingles to match at their scale."""
    hits = doc_hits.select("row", inline("hits")).select(
        "*", explode(scales).alias("scale")
    )
    first_window_id = floor(col("position") / col("scale.stride"))
    window_ids = explode(array(first_window_id, first_window_id + 1))
    windowed = hits.filter("width = scale.width").withColumn("window", window_ids)
    grouped = windowed.groupBy("row", "scale", "window").agg(
        expr("collect_list(struct(position, shingle)) AS hits")
    )
    windows = grouped.withColumn("shingles", sort_array(array_distinct("hits.shingle")))
    content_hash = unhex(md5(to_json(struct("scale", "shingles"))))
    return windows.filter(size("shingles") >= col("scale.min_shared")).withColumn(
        "content", content_hash
    )


def _find_verified_matches(
    windows: DataFrame, templates_df: DataFrame, scales: Column, min_containment: float
) -> DataFrame:
    """Join distinct windows to templates on LSH band keys and keep the pairs that meet ``min_containment``."""
    with_scale = templates_df.withColumn("scale", explode(scales)).filter(
        "width = scale.width AND stride = scale.stride"
    )
    template_bands = with_scale.select(
        "template",
        explode(_compute_band_keys(col("wanted"), col("scale"))).alias("band"),
    )
    window_bands = windows.select(
        "content",
        explode(_compute_band_keys(col("shingles"), col("scale"))).alias("band"),
    )
    candidates = (
        window_bands.join(broadcast(template_bands), "band")
        .select("content", "template")
        .distinct()
    )
    pairs = candidates.join(windows, "content").join(
        broadcast(templates_df), "template"
    )
    with_overlap = pairs.withColumn("shared", array_intersect("shingles", "wanted"))
    scored = with_overlap.withColumn("containment", size("shared") / size("wanted"))
    matches = scored.filter(col("containment") >= min_containment)
    return matches.select("content", "license", "width", "shared", "containment")


def _compute_band_keys(shingles: Column, scale: Column) -> Column:
    """Return the LSH key for each band of a shingle set's MinHash signature."""

    def hash_band(band: Column) -> Column:
        def min_hash(row: int) -> Column:
            return array_min(
                transform(shingles, lambda shingle: xxhash64(band, lit(row), shingle))
            )

        return xxhash64(scale, band, *map(min_hash, range(ROWS_PER_BAND)))

    return transform(sequence(lit(1), scale["bands"]), hash_band)


def _deduplicate_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Return the best ``notice`` from each group of overlapping matches within a ``row``."""
    positions = F.filter("hits", lambda hit: array_contains("shared", hit["shingle"]))[
        "position"
    ]
    spans = matches.withColumns(
        {"start": array_min(positions), "end": array_max(positions) + col("width")}
    )
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = spans.withColumn(
        "opens", when(col("start") < prev_max_end, 0).otherwise(1)
    )
    passages = with_start_flag.withColumn("passage", F.sum("opens").over(window_spec))
    rank_key = struct(
        "containment",
        size("shared"),
        col("end") - col("start"),
        "license",
        -col("start"),
    )
    notice = max_by(struct("start", "end", "license", "containment"), rank_key)
    return passages.groupBy("row", "passage").agg(notice.alias("notice"))


def _typed_literal(value: Sequence, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
