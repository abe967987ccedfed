"""License scanning by diagonal voting, in pure Spark SQL.

Each word n-gram of each text is hashed and joined to an index of template n-grams. A hit at text position ``p`` and
template position ``q`` votes for the *diagonal* ``p - q``: the position where that template would start. An inserted
or deleted word shifts subsequent votes to an adjacent diagonal, so nearby diagonals are merged. Within a merged group,
each template position keeps the vote closest to the diagonal with the most votes. The span covered by these votes is
then verified by its word-level edit distance to the template.

The texts are read once and never shuffled; only the votes are.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickembed.functions.barriers import with_pushdown_barrier
from clickembed.llm.license_templates import NAME, NOTICE, TEMPLATES, Template
from clickembed.llm.terms import split_into_passages, extract_terms
from clickembed.operators.joins import lookup_join
from clickembed.sources.staging import Sized, materialise, stage

# Texts are tokenised one passage at a time, because a word takes about 20 times its size in executor memory.
PASSAGE_WORDS = 1 << 16

# For word-level edit distance, each distinct template word is encoded as one character, starting at this code point.
_FIRST_SYMBOL = 0x10000
_OTHER_WORD = "?"


@dataclass(frozen=True)
class VotingConfig:
    """Diagonal voting settings. A template shorter than ``gram_words`` is treated as a single n-gram.

    For notices only, diagonals up to ``max_shift`` words apart are merged, and a span must reach ``min_similarity``.
    """

    gram_words: int = 3
    max_shift: int = 6
    min_similarity: float = 0.7


@dataclass(frozen=True)
class LicenseScan:
    """License scan results. ``documents`` has a ``row`` number, ``doc_id`` and ``n_words`` for each input row.

    ``spans`` has one row per verified span: ``row``, ``doc_id``, the template's ``kind`` and ``label``, zero-based
    ``start`` and exclusive ``end`` word offsets, and ``similarity`` (one minus the edits per template word).
    """

    documents: DataFrame
    spans: DataFrame

    def summary(self) -> DataFrame:
        """Return one summary row per input row, with its ``doc_id`` and ``n_words``.

        ``n_names`` counts license name mentions, positioned from ``first_name`` to ``last_name`` (null if none), and
        ``named`` lists their labels. ``labels`` lists the labels of all spans; ``score`` is their max similarity, or 0.
        """
        is_name = F.col("kind") == NAME
        rows = self.documents.unionByName(self.spans, allowMissingColumns=True)
        summaries = rows.groupBy("row", "doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.count_if(is_name).alias("n_names"),
            F.min(F.when(is_name, F.col("start"))).alias("first_name"),
            F.max(F.when(is_name, F.col("start"))).alias("last_name"),
            F.sort_array(F.collect_set(F.when(is_name, F.col("label")))).alias("named"),
            F.sort_array(F.collect_set("label")).alias("labels"),
            F.coalesce(F.max("similarity"), F.lit(0.0)).alias("score"),
        )
        return summaries.drop("row")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | DataFrame = TEMPLATES,
    config: VotingConfig = VotingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LicenseScan:
    """Search the full text of each document for license templates, tokenising with :mod:`clickembed.llm.terms`.

    Every occurrence of a name or variant is reported. Where notices overlap, only the most similar one is reported.
    Rows are scanned independently, so null ids, duplicate ids and duplicate rows all keep their results. Null and empty
    texts have no words or spans, and empty input gives empty output. Very long texts are processed in overlapping
    passages, which does not affect the result. Other columns are ignored, regardless of their names.

    ``templates`` may be a DataFrame of ``kind``, ``label`` and ``text``, such as a catalog of full license texts.
    Templates are deduplicated, and those with a null field are ignored.
    """
    catalog = (
        templates
        if isinstance(templates, DataFrame)
        else _templates_to_dataframe(docs.sparkSession, templates)
    )
    encoded_templates = _encode_templates(catalog, config)
    template_index = _build_template_index(encoded_templates.frame, config.gram_words)
    widths = range(
        template_index.stats["least_width"] or config.gram_words, config.gram_words + 1
    )

    ngrams = _extract_text_ngrams(docs, id_col, text_col, config.gram_words)
    hashed = ngrams.withColumn(
        "hash", F.explode(F.array(*[_ngram_hash(width) for width in widths]))
    )
    # Keep each passage's first n-gram even without a hit, so that the same pass also lists every input row.
    is_passage_start = F.col("position") % PASSAGE_WORDS == 0
    hits = lookup_join(hashed, template_index, "hash", "left").filter(
        F.isnotnull("template") | is_passage_start
    )
    is_exact_match = _ngram_text(config.gram_words, F.col("width")) == F.col(
        "gram_text"
    )
    hits = hits.withColumn("template", F.when(is_exact_match, F.col("template")))
    hits = materialise(
        hits.select(
            "row", "doc_id", "n_words", "position", "template", "place", "gram_symbols"
        )
    )

    candidates = _merge_diagonals(
        hits.filter(F.isnotnull("template")), encoded_templates
    )
    documents = (
        hits.filter(is_passage_start)
        .groupBy("row", "doc_id")
        .agg(F.max("n_words").alias("n_words"))
    )
    return LicenseScan(
        documents,
        _resolve_overlapping_notices(_verify_candidates(candidates, encoded_templates)),
    )


def _extract_text_ngrams(
    docs: DataFrame, id_col: str, text_col: str, gram_words: int
) -> DataFrame:
    """Return the ``gram`` at each ``position`` of each ``row``, with ``n_words`` counted to the end of its passage."""
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("doc_id"),
        text_col,
    )
    passages = F.posexplode_outer(
        split_into_passages(text_col, PASSAGE_WORDS, gram_words - 1)
    ).alias("number", "passage")
    passage_offset = F.zeroifnull("number") * PASSAGE_WORDS
    words = with_pushdown_barrier(extract_terms("passage"))
    rows = rows.select("row", "doc_id", passages).withColumns(
        {"earlier": passage_offset, "words": words}
    )
    rows = rows.withColumn("n_words", F.col("earlier").cast("long") + F.size("words"))
    ngrams = _sliding_ngrams(rows, gram_words).filter(F.col("position") < PASSAGE_WORDS)
    return ngrams.selectExpr(
        "row", "doc_id", "n_words", "earlier + position AS position", "gram"
    )


def _templates_to_dataframe(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    literals = F.array(
        *[F.array(*map(F.lit, template)) for template in templates]
    ).cast("array<array<string>>")
    rows = spark.range(1, numPartitions=1).select(F.explode(literals).alias("fields"))
    return rows.select(
        *[
            F.col("fields")[index].alias(name)
            for index, name in enumerate(Template._fields)
        ]
    )


def _encode_templates(catalog: DataFrame, config: VotingConfig) -> Sized:
    """Stage each distinct template with a ``template`` id, its ``words`` and ``symbols``, and edit and shift limits."""
    rows = (
        catalog.select(*Template._fields)
        .dropna()
        .select("kind", "label", extract_terms("text").alias("words"))
    )
    rows = rows.distinct().withColumn("template", F.monotonically_increasing_id())

    def encode_word(word: Column) -> Column:
        return F.decode(
            F.unhex(
                F.lpad(F.hex(F.array_position("words", word) + _FIRST_SYMBOL), 8, "0")
            ),
            "UTF-32",
        )

    edit_budget = F.floor(F.round(F.size("words") * (1 - config.min_similarity), 9))
    max_edits = F.when(F.col("kind") == NOTICE, edit_budget).otherwise(0)
    return stage(
        rows.filter(F.size("words") > 0).withColumns(
            {
                "symbols": F.array_join(F.transform("words", encode_word), ""),
                "max_edits": max_edits,
                "max_shift": F.least(max_edits, F.lit(config.max_shift)),
            }
        )
    )


def _build_template_index(templates: DataFrame, gram_words: int) -> Sized:
    """Stage the ``hash``, text and symbols of the n-gram at each position (``place``) of each template."""
    ngrams = _sliding_ngrams(
        templates.withColumn("width", F.least(F.size("words"), F.lit(gram_words))),
        gram_words,
    )
    position = F.col("position")
    width = F.col("width")
    template_index = ngrams.filter(position + width <= F.size("words")).select(
        F.element_at(
            F.array(*[_ngram_hash(n) for n in range(1, gram_words + 1)]), width
        ).alias("hash"),
        "template",
        position.alias("place"),
        "width",
        _ngram_text(gram_words, width).alias("gram_text"),
        F.substring("symbols", position + 1, width).alias("gram_symbols"),
    )
    return stage(template_index, least_width=F.min("width"))


def _sliding_ngrams(rows: DataFrame, gram_words: int) -> DataFrame:
    """Explode ``words`` into one null-padded ``gram`` per ``position``, with at least one row per input row."""
    padded = F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit(None)))
    shifted = [
        F.slice("words", shift + 1, F.size("words")).alias(f"word_{shift}")
        for shift in range(1, gram_words)
    ]
    return rows.select(
        "*",
        F.posexplode(F.arrays_zip(padded.alias("word_0"), *shifted)).alias(
            "position", "gram"
        ),
    )


def _ngram_word_columns(width: int) -> list[Column]:
    return [F.col(f"gram.word_{shift}") for shift in range(width)]


def _ngram_hash(width: int) -> Column:
    return F.xxhash64(F.lit(width), *_ngram_word_columns(width))


def _ngram_text(gram_words: int, width: Column) -> Column:
    return F.array_join(
        F.slice(F.array(*_ngram_word_columns(gram_words)), 1, width), " "
    )


def _merge_diagonals(hits: DataFrame, templates: Sized) -> DataFrame:
    """Return one row per run of nearby diagonals, with its sorted ``votes`` (``position`` and ``gram_symbols``)."""
    candidate_keys = ["row", "doc_id", "template"]
    diagonal = (F.col("position") - F.col("place")).alias("diagonal")
    # All later steps operate within a single text, so they reuse this partitioning.
    diagonals = hits.repartition("row").groupBy(*candidate_keys, diagonal)
    diagonals = diagonals.agg(
        F.collect_list(F.struct("position", "gram_symbols")).alias("votes")
    )
    diagonals = lookup_join(
        diagonals,
        templates.narrowed(templates.frame.select("template", "max_shift")),
        "template",
    )

    window = Window.partitionBy(*candidate_keys).orderBy("diagonal")
    exceeds_max_shift = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "max_shift"
    )
    runs = diagonals.withColumn("is_far", exceeds_max_shift).withColumn(
        "run", F.count_if("is_far").over(window)
    )

    # Keep one vote per template position, or an n-gram repeated after a notice would extend its span until it fails.
    run_keys = [*candidate_keys, "run"]
    priority = F.struct(F.size("votes"), -F.col("diagonal"))
    best_diagonal = F.max_by("diagonal", priority).over(Window.partitionBy(*run_keys))
    votes = runs.withColumn(
        "drift", F.abs(F.col("diagonal") - best_diagonal)
    ).withColumn("vote", F.explode("votes"))
    by_template_position = votes.groupBy(
        *run_keys, (F.col("vote.position") - F.col("diagonal")).alias("place")
    )
    nearest_votes = by_template_position.agg(
        F.min_by("vote", F.struct("drift", "diagonal")).alias("vote")
    )
    return nearest_votes.groupBy(*run_keys).agg(
        F.sort_array(F.collect_list("vote")).alias("votes")
    )


def _verify_candidates(candidates: DataFrame, templates: Sized) -> DataFrame:
    """Keep candidates within their template's edit limit. Words not covered by a voting n-gram count as edits."""
    votes = F.col("votes")

    def pad_to_next_vote(vote: Column, index: Column) -> Column:
        length = F.coalesce(
            F.get(votes, index + 1)["position"] - vote["position"],
            F.length(vote["gram_symbols"]),
        )
        return F.rpad(vote["gram_symbols"], length, _OTHER_WORD)

    spans = lookup_join(candidates, templates, "template")
    spans = spans.withColumn(
        "spelled",
        with_pushdown_barrier(F.array_join(F.transform(votes, pad_to_next_vote), "")),
    )
    spans = spans.withColumn(
        "edits", with_pushdown_barrier(F.levenshtein("spelled", "symbols"))
    )
    start = votes[0]["position"].cast("long")
    return spans.filter(F.col("edits") <= F.col("max_edits")).select(
        *["row", "doc_id", "kind", "label"],
        start.alias("start"),
        (start + F.length("spelled")).alias("end"),
        (1 - F.col("edits") / F.length("symbols")).alias("similarity"),
    )


def _resolve_overlapping_notices(spans: DataFrame) -> DataFrame:
    """Keep the most similar of each group of overlapping notices, as related licenses have near-identical notices."""
    window = Window.partitionBy("row", "kind").orderBy("start", "end", "label")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn(
        "is_clear", (F.col("kind") != NOTICE) | (F.col("start") >= prev_max_end)
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = spans.withColumn("passage", F.count_if("is_clear").over(cumulative_window))
    rank_window = Window.partitionBy("row", "kind", "passage").orderBy(
        F.desc("similarity"), "start", "label"
    )
    ranked = spans.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") == 1).drop("is_clear", "passage", "rank")
