"""Map words to final terms by applying dictionary stop words and synonyms, then stemming.

A dictionary can be arbitrarily large, so only a bounded subset is broadcast for in-row lookups and the rest
is applied with a join. A stop word maps to the empty term, which preserves its position in rows and phrases
but is never indexed or searched for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.analyzers import ANALYZERS, DEFAULT_ANALYZER, terms
from termweave.functions.sql import Sql, identifier
from termweave.operators import joins
from termweave.operators.joins import (
    broadcast_or_salted_join,
    salt_expr,
    repartition_after_grouping,
)
from termweave.settings import Dictionary
from termweave.sources.workspace import (
    materialize,
    materialize_with_metrics,
    release,
    new_scratch_path,
)

# Longer words and terms are never broadcast, so the row count bounds the size of the broadcast.
MAX_BROADCAST_BYTES = 64


def validate_entries(entries: DataFrame, analyzer: str = DEFAULT_ANALYZER) -> DataFrame:
    """Add a ``verdict`` to rows of ``entry_id``, ``kind`` ('stop' or 'synonym'), ``word`` and ``replacement``.

    An entry is 'ok' if its word and, for a synonym, its replacement each tokenize to exactly one term.
    """
    verdict = f"""CASE
        WHEN (kind IN ('stop', 'synonym')) IS NOT TRUE THEN 'bad_kind'
        WHEN size({terms("word", analyzer)}) != 1 THEN 'bad_word'
        WHEN kind = 'synonym' AND size({terms("replacement", analyzer)}) != 1 THEN 'bad_replacement'
        ELSE 'ok' END"""
    return entries.selectExpr("*", f"{verdict} AS verdict")


def dictionary_of(entries: DataFrame, analyzer: str = DEFAULT_ANALYZER) -> Dictionary:
    """Build a dictionary for ``IndexSpec`` from the valid entries (see ``validate_entries``).

    Entries are deduplicated by word, keeping the lowest ``entry_id``.
    """
    term = f"if(kind = 'stop', '', get({terms('replacement', analyzer)}, 0))"
    return _written(
        validate_entries(entries, analyzer)
        .where("verdict = 'ok'")
        .selectExpr(
            "entry_id", f"get({terms('word', analyzer)}, 0) AS word", f"{term} AS term"
        )
        .groupBy("word")
        .agg(F.expr("min_by(term, entry_id) AS term"))
    )


def stop_list(words: DataFrame, analyzer: str = DEFAULT_ANALYZER) -> Dictionary:
    """Build a dictionary in which every ``word``, normalized but not tokenized, is a stop word."""
    return _written(
        words.selectExpr(
            f"{ANALYZERS[analyzer].normalize('word')} AS word", "'' AS term"
        ).distinct()
    )


def _written(mappings: DataFrame) -> Dictionary:
    path = new_scratch_path(mappings.sparkSession)
    mappings.write.parquet(path)
    stored = mappings.sparkSession.read.schema(mappings.schema).parquet(path)
    return Dictionary(
        path,
        *stored.selectExpr(
            "count(*)", "coalesce(bit_xor(xxhash64(word, term)), 0)"
        ).first(),
    )


def can_change_words(analyzer: str, dictionary: Dictionary | None) -> bool:
    """Return whether any word's final term can differ from the word itself."""
    return bool(dictionary or ANALYZERS[analyzer].stem)


def with_term(
    words: DataFrame, analyzer: str, dictionary: Dictionary | None
) -> DataFrame:
    """Add the final ``term`` of each ``word``. Synonyms are not resolved recursively."""
    if dictionary:
        words = broadcast_or_salted_join(
            words,
            dictionary.entries(words.sparkSession),
            ["word"],
            dictionary.n_entries,
            "left",
        )
    term = "coalesce(term, word)" if dictionary else "word"
    stem = ANALYZERS[analyzer].stem
    return words.withColumn("term", F.expr(stem(term) if stem else term))


def with_final_terms(
    rows: DataFrame, key: str, words: Sql, analyzer: str, dictionary: Dictionary | None
) -> DataFrame:
    """Add ``_final_terms``, the terms of the array ``words`` in order, to rows uniquely identified by ``key``.

    Rows are salted with one salt value per task, and each word is looked up and stemmed once per salt, so
    frequent words do not cause skew. Evaluation is lazy, but every word is shuffled; see ``Lexicon`` for whole
    tables. Spark's size estimates ignore the rows added by an explode, so the joins use merge hints to
    prevent broadcasting the exploded words.
    """
    tokens = rows.selectExpr(
        f"{identifier(key)} AS _owner", f"{words} AS words"
    ).selectExpr(
        "_owner",
        f"{salt_expr(rows, '_owner')} AS share",
        "posexplode(words) AS (offset, word)",
    )
    term_lookup = with_term(
        tokens.select("word", "share").distinct(), analyzer, dictionary
    )
    term_lists = (
        tokens.join(term_lookup.hint("merge"), ["word", "share"])
        .groupBy("_owner")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(offset, term))).term AS _final_terms"
            )
        )
    )
    return _join_term_lists(rows, identifier(key), term_lists).withColumn(
        "_final_terms", F.expr("coalesce(_final_terms, array())")
    )


def _join_term_lists(rows: DataFrame, owner: Sql, lists: DataFrame) -> DataFrame:
    return rows.join(
        lists.hint("merge"), F.expr(owner) == F.col("_owner"), "left"
    ).drop("_owner")


@dataclass(frozen=True)
class Lexicon:
    """A word-to-term mapping for one table, computed once per distinct word and applied within each row.

    Attributes:
        owner: non-null key expression that distinguishes rows with different words.
        common: size-bounded broadcast lookup table of ``word`` and ``term``.
        rare: per row, the ``offset`` and ``term`` of changed words missing from ``common``; None if all fit.
    """

    owner: Sql
    common: Broadcast
    rare: DataFrame | None = None

    @classmethod
    def of(
        cls,
        table: DataFrame,
        owner: Sql,
        words: Sql,
        analyzer: str,
        dictionary: Dictionary | None,
    ) -> Lexicon:
        """Eagerly look up and stem the distinct ``words`` of a table."""
        keyed_words = table.selectExpr(f"{owner} AS _owner", f"{words} AS words")
        is_short = (
            f"greatest(octet_length(word), octet_length(term)) <= {MAX_BROADCAST_BYTES}"
        )
        if (
            not ANALYZERS[analyzer].stem
            and dictionary.n_entries <= joins.BROADCAST_ROWS
        ):
            entries = dictionary.entries(table.sparkSession)
            if entries.where(f"NOT {is_short}").isEmpty():
                return cls(owner, _broadcast(entries))
        word_counts = (
            keyed_words.selectExpr("explode_outer(words) AS word")
            .where("word IS NOT NULL")
            .groupBy("word")
            .count()
        )
        vocabulary, metrics = materialize_with_metrics(
            with_term(repartition_after_grouping(word_counts), analyzer, dictionary),
            n_changed="count_if(term != word)",
            n_long=f"count_if(term != word AND NOT {is_short})",
        )
        changed = vocabulary.where("term != word")
        rare = None
        if metrics["n_changed"] <= joins.BROADCAST_ROWS and not metrics["n_long"]:
            common = _broadcast(changed)
        else:
            common = _broadcast(
                vocabulary.where(is_short)
                .orderBy(F.desc("count"), "word")
                .limit(joins.BROADCAST_ROWS)
            )
            rare = materialize(
                keyed_words.select(
                    "_owner", _mask_common_words(common, F.col("words")).alias("words")
                )
                .selectExpr("_owner", "posexplode_outer(words) AS (offset, word)")
                .where("word IS NOT NULL")
                .join(changed.hint("merge"), "word")
                .groupBy("_owner")
                .agg(F.expr("collect_list(struct(offset, term)) AS _rare_terms"))
            )
        release(vocabulary)
        return cls(owner, common, rare)

    def prepared(self, table: DataFrame) -> DataFrame:
        """Join the rare terms that ``final_terms`` requires, if any, to the table."""
        return (
            table
            if self.rare is None
            else _join_term_lists(table, self.owner, self.rare)
        )

    def final_terms(self, words: Sql) -> Column:
        """Return a column with the terms of ``words`` in order. The rows must come from ``prepared``."""
        common = self.common

        @F.arrow_udf("array<string>")
        def replace_words(lists: pa.Array, rare_lists: pa.Array) -> pa.Array:
            flat_words = lists.flatten()
            rare = rare_lists.flatten()
            lookup = common.value
            offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            lookup_indices = (
                pc.index_in(flat_words, lookup["word"].cast(flat_words.type))
                .fill_null(-1)
                .to_numpy()
            )
            take_indices = np.where(
                lookup_indices < 0,
                np.arange(len(flat_words)),
                len(flat_words) + lookup_indices,
            )
            n_rare = rare_lists.value_lengths().fill_null(0).to_numpy()
            rare_positions = (
                np.repeat(offsets[:-1], n_rare) + rare.field("offset").to_numpy()
            )
            take_indices[rare_positions] = (
                len(flat_words) + len(lookup) + np.arange(len(rare))
            )
            values = pa.concat_arrays(
                [
                    flat_words,
                    *lookup["term"].cast(flat_words.type).chunks,
                    rare.field("term"),
                ]
            )
            return pa.ListArray.from_arrays(offsets, values.take(take_indices))

        rare_terms = (
            "CAST(array() AS array<struct<offset: int, term: string>>)"
            if self.rare is None
            else "_rare_terms"
        )
        return replace_words(F.expr(words), F.expr(rare_terms))


def _broadcast(words: DataFrame) -> Broadcast:
    return words.sparkSession.sparkContext.broadcast(
        words.select("word", "term").toArrow()
    )


def _mask_common_words(common: Broadcast, words: Column) -> Column:
    """Replace each array element found in the ``common`` lookup table with null."""

    @F.arrow_udf("array<string>")
    def mask_words(lists: pa.Array) -> pa.Array:
        flat_words = lists.flatten()
        masked = pc.if_else(
            pc.is_in(flat_words, common.value["word"].cast(flat_words.type)),
            pa.scalar(None, flat_words.type),
            flat_words,
        )
        return pa.ListArray.from_arrays(
            lists.offsets.to_numpy() - lists.offsets[0].as_py(), masked
        )

    return mask_words(words)
