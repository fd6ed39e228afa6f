"""Detect benchmark items in documents, even with changed numbers, names or units, using only Spark SQL functions.

Numbers, units and names are replaced with typed placeholders to turn each question into a template. Sliding windows
(n-grams) of the templates are hashed and joined. Windows of the plain lowercase words are matched too, because
name detection relies on capitalization, which a copy may not preserve. The matches for one item at one document
offset form an *alignment*, which counts only if it fills the item's placeholders consistently.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.sql import columns, with_columns, sql_literal_list
from candlemill.llm.tasks import DOCUMENT_KEY
from candlemill.sinks.scratch import materialize

# Units of length, mass, volume, time, speed, currency and proportion. Full names also match with a plural "s".
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year dollar cent euro rupee degree
""".split()
UNIT_SYMBOLS = """
    inches feet mm cm km ft yd mg kg oz lb lbs ml sec min hr hrs mph kph usd eur gbp percent $ € £ ¥ %
""".split()

# Spelled-out numbers, which map to the same placeholder as digits.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Words that often start a sentence and should not be treated as names when capitalized.
SENTENCE_OPENERS = """
    a after an and as at before but by each every find for from he her his how if in it its of on she so
    that the their then there these they this to we what when where which while who why with you
""".split()

_WORD = r"\p{N}+(?:[.,]\p{N}+)*|\p{L}[\p{L}\p{M}]*|[$€£¥%]"

_TEMPLATE_WORD = rf"""CASE
    WHEN word IN ({sql_literal_list([*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_SYMBOLS])}) THEN '<unit>'
    WHEN word RLIKE r'^\p{{N}}' OR word IN ({sql_literal_list(NUMBER_WORDS)}) THEN '<number>'
    WHEN word != written AND written RLIKE r'^\p{{Lu}}\p{{Ll}}' AND word NOT IN ({sql_literal_list(SENTENCE_OPENERS)})
        THEN '<name>'
    ELSE word END"""


def with_templates(df: DataFrame) -> DataFrame:
    """Tokenize ``text`` into lowercase ``words`` without punctuation, and add a ``template`` of the same length."""
    tokenized_df = with_columns(
        df, written=f"regexp_extract_all(coalesce(text, ''), r'{_WORD}', 0)"
    )
    lowercased_df = with_columns(
        tokenized_df, words="transform(written, word -> lower(word))"
    )
    return with_columns(
        lowercased_df,
        template=f"zip_with(written, words, (written, word) -> {_TEMPLATE_WORD})",
    ).drop("written")


@dataclass(frozen=True)
class Decontaminator:
    """Matches document ``text`` against a ``benchmark`` DataFrame with ``item_id`` and ``text`` columns.

    An item has leaked if consistent windows of ``window_words`` words cover at least ``min_words`` of its words, or
    a ``min_coverage`` fraction of them. An item shorter than a window forms a single window. Each window needs
    ``min_fixed_words`` non-placeholder words, so null items, empty items and items below that minimum never match.
    Items are deduplicated by text, keeping the minimum ID. Benchmark windows use a broadcast join up to
    ``max_broadcast_bytes`` and a shuffle join above that.

    Null and empty documents are clean. IDs may be null or duplicated: each row is evaluated on its own text.
    """

    benchmark: DataFrame
    window_words: int = 8
    min_fixed_words: int = 4
    min_words: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.9
    max_broadcast_bytes: int = 64 << 20

    def flag(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated`` and ``n_items`` for each input row. Extra input columns are ignored.

        ``item_id``, ``coverage`` and ``reparameterized`` describe the item with the highest coverage, with ties
        broken by minimum ID.
        """
        leak_summary_df = (
            self._leaks(docs_df)
            .groupBy("document")
            .agg(
                *columns(
                    n_items="count(*)",
                    best="min(struct(-coverage AS rank, item_id, coverage, reparameterized))",
                )
            )
        )
        keyed_df = docs_df.selectExpr("doc_id", f"{DOCUMENT_KEY} AS document")
        return keyed_df.join(leak_summary_df, "document", "left").selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(best.coverage, 0) AS coverage",
            "coalesce(best.reparameterized, false) AS reparameterized",
        )

    def remove(self, docs_df: DataFrame) -> DataFrame:
        """Filter out contaminated rows, preserving all input columns."""
        contaminated_df = materialize(
            self._leaks(docs_df).select("document").distinct()
        )
        keyed_df = docs_df.selectExpr(
            f"{DOCUMENT_KEY} AS document", "struct(*) AS original"
        )
        return keyed_df.join(contaminated_df, "document", "anti").select("original.*")

    def _leaks(self, docs_df: DataFrame) -> DataFrame:
        """Return one row per (document, leaked item) pair."""
        consistent_df = _score_alignments(self._matches(docs_df)).filter(
            f"consistency >= {self.min_consistency}"
        )
        word_counts_df = consistent_df.groupBy("document", "item").agg(
            *columns(
                words="size(array_distinct(flatten(collect_set(places))))",
                reparameterized="bool_or(reparameterized)",
            )
        )
        coverage_df = with_columns(
            word_counts_df, item_id="item.item_id", coverage="words / item.length"
        )
        return coverage_df.filter(
            f"words >= {self.min_words} OR coverage >= {self.min_coverage}"
        )

    def _matches(self, docs_df: DataFrame) -> DataFrame:
        """Join document windows to benchmark windows by hash, returning the document's words as ``found``."""
        item_windows_df = materialize(self._item_windows())
        row_bytes_expr = "128 + 32 * width + 2 * octet_length(array_join(expected, ''))"
        widths, estimated_bytes = item_windows_df.selectExpr(
            "sort_array(collect_set(width))", f"coalesce(sum({row_bytes_expr}), 0)"
        ).first()
        if estimated_bytes <= self.max_broadcast_bytes:
            item_windows_df = F.broadcast(item_windows_df)
        templates_df = with_templates(
            docs_df.selectExpr(f"{DOCUMENT_KEY} AS document", "text")
        )
        doc_windows_df = _hash_windows(
            templates_df.withColumn(
                "width", F.explode(F.lit(widths or [self.window_words]))
            )
        )
        return (
            doc_windows_df.drop("width")
            .join(item_windows_df, "window")
            .selectExpr(
                "document",
                "item",
                "item_start",
                "start - item_start AS shift",
                "kinds",
                "expected",
                "slice(words, start, width) AS found",
            )
        )

    def _item_windows(self) -> DataFrame:
        items_df = with_templates(
            self.benchmark.groupBy("text").agg(*columns(item_id="min(item_id)"))
        )
        windows_df = _hash_windows(
            with_columns(items_df, width=f"least(size(words), {self.window_words})")
        ).selectExpr(
            "window",
            "struct(item_id, xxhash64(text) AS text_hash, size(words) AS length) AS item",
            "start AS item_start",
            "width",
            "slice(template, start, width) AS kinds",
            "slice(words, start, width) AS expected",
        )
        fixed_words_expr = "if(window = xxhash64(expected), width, size(filter(kinds, kind -> kind NOT LIKE '<%')))"
        return windows_df.filter(f"{fixed_words_expr} >= {self.min_fixed_words}")


def _hash_windows(df: DataFrame) -> DataFrame:
    """Hash the ``width`` words at each ``start``, emitting an extra row for the template hash if it differs."""
    starts_df = with_columns(
        df,
        start="explode(if(size(words) >= width, sequence(1, size(words) - width + 1), NULL))",
    )
    hashed_df = with_columns(
        starts_df,
        plain="xxhash64(slice(words, start, width))",
        typed="xxhash64(slice(template, start, width))",
    )
    return with_columns(
        hashed_df,
        window="explode(if(plain = typed, array(plain), array(plain, typed)))",
    )


def _score_alignments(matches_df: DataFrame) -> DataFrame:
    """Compute each alignment's covered item positions (``places``) and fraction of consistently filled placeholders.

    A conflict occurs when one item value has two different replacements, or two item names map to the same name.
    """
    word_pairs_expr = """inline(transform(expected, (word, i) ->
        struct(item_start + i AS place, kinds[i] AS kind, word AS was, found[i] AS now)))"""
    alignments_df = (
        matches_df.selectExpr("document", "item", "shift", word_pairs_expr)
        .groupBy("document", "item", "shift")
        .agg(
            *columns(
                places="sort_array(collect_set(place))",
                slots="size(collect_set(place) FILTER (WHERE kind LIKE '<%'))",
                bindings="collect_set(struct(was, now)) FILTER (WHERE kind LIKE '<%')",
                names="collect_set(struct(was, now)) FILTER (WHERE kind = '<name>')",
                reparameterized="bool_or(was != now)",
            )
        )
    )
    conflicts_expr = "size(bindings) - size(array_distinct(bindings.was)) + size(names) - size(array_distinct(names.now))"
    return with_columns(
        alignments_df, consistency=f"1 - ({conflicts_expr}) / greatest(slots, 1)"
    )
