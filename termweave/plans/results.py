"""Read search results as hits, ids, rows or totals."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from termweave.functions.sql import Sql, identifier
from termweave.operators import ordering
from termweave.operators.batch import QueryBatch
from termweave.operators.index import Index
from termweave.operators.joins import broadcast_if_few, lookup_join
from termweave.operators.ordering import (
    SortKey,
    order_by_score_desc,
    order_by,
    with_row_numbers,
)

# Columns that a search adds to the requests, so requests must not already contain them.
RESERVED_COLUMNS = frozenset(
    """by_text fetched identity is_hybrid mode n_characters n_hits n_kept n_salts n_text_hits page_total paging
    place route row_key salt score search_no search_outline similarity stands_for text_rank total""".split()
)

POSITIONS_PER_CHUNK = 1_000

# A search has one hit list per pass, shared by all requests that were answered by that pass.
_LISTING_KEYS = ["search_no", "is_hybrid"]
_PAGE_KEYS = [*_LISTING_KEYS, "paging"]
_SCORE_COLUMNS = ("score", "mode", "by_text", "text_rank", "similarity")
_OUTPUT_COLUMNS = ("place", *_SCORE_COLUMNS, "page_total", "total")
_IS_ON_PAGE = "place > paging.skipped AND place <= coalesce(paging.last_place, place)"
_PAGE_TOTAL = (
    "greatest(least(coalesce(n_hits, 0), paging.last_place) - paging.skipped, 0)"
)
_TOTAL_EXPRS = (
    f"{_PAGE_TOTAL} AS page_total",
    "if(paging.exact_total AND page_total > 0, n_hits, page_total) AS total",
)


def join_hit_context(hits: DataFrame, index: Index, batch: QueryBatch) -> DataFrame:
    """Pack each hit into the struct ``hit`` and join it to its row's columns and its search's options."""
    packed = hits.selectExpr("search_no", "row_key", "struct(*) AS hit")
    options = (f"identity.{identifier(option)}" for option in batch.options)
    return batch.with_both_sides(packed, index.keyed_rows("*"), *options)


@dataclass(frozen=True)
class ResultSizeBounds:
    """Upper bounds measured during a search, used to choose the sort and join strategies for its hits.

    Attributes:
        n_hits: the number of retained hits across all hit lists.
        most_hits: the number of retained hits in the longest hit list.
        depth: the last position that any request asks for, or None if any request is unlimited.
        same_paging: whether all requests ask for the same positions.
        is_cut: whether hits that cannot appear on a page were pruned and only counted.
    """

    n_requests: int
    n_hits: int
    most_hits: int
    depth: int | None
    same_paging: bool
    is_cut: bool

    @property
    def n_ranked(self) -> int:
        """Upper bound on the total number of hits after truncating every hit list to ``depth``."""
        return (
            self.n_hits
            if self.depth is None
            else min(self.n_hits, 2 * self.n_requests * self.depth)
        )

    @property
    def most_ranked(self) -> int:
        """Upper bound on the length of a single hit list after truncating it to ``depth``."""
        return self.most_hits if self.depth is None else min(self.most_hits, self.depth)


@dataclass(frozen=True)
class Results:
    """The result of ``search``. Every DataFrame it returns starts with the requests' own columns.

    A hit has the table's key, ``score``, ``mode`` (the pass that found it: 'prefix', 'fts_only' or
    'hybrid') and the score components: ``by_text``, ``text_rank`` and, if hybrid, ``similarity``.
    A table column whose name collides with another column is prefixed with ``row_``.
    """

    _index: Index
    _batch: QueryBatch
    _request_columns: tuple[str, ...]
    _requests: DataFrame
    _scored: DataFrame
    _order: tuple[SortKey, ...]
    _extent: ResultSizeBounds
    _release: Callable[[], None]

    def hits(self, *row_columns: str) -> DataFrame:
        """Return the hits on each request's page, with ``place``, totals and the given row columns.

        ``page_total`` counts the hits returned; ``total`` does too, unless an exact total was requested.
        """
        paged = self._paged(
            self._fetching(
                self._ranked_and_counted(), self._extent.n_ranked, row_columns
            )
        )
        return paged.selectExpr(
            *self._passed_through,
            "place",
            *self._hit_columns(row_columns),
            *_TOTAL_EXPRS,
        )

    def matches(self, *row_columns: str) -> DataFrame:
        """Return all hits from the pass that answered each request, without the cost of sorting them."""
        if self._extent.is_cut:
            raise ValueError("matches() needs a search without a limit or a page")
        fetched = self._fetching(self._scored, self._extent.n_hits, row_columns)
        return self._per_request(fetched, _LISTING_KEYS).selectExpr(
            *self._passed_through, *self._hit_columns(row_columns)
        )

    def rows(self) -> DataFrame:
        """Return ``hits`` with all table columns not already in the requests, sorted by request and ``place``."""
        excluded_columns = {self._index.spec.key, *self._request_columns}
        hits = self.hits(
            *(
                column
                for column in self._index.rows.columns
                if column not in excluded_columns
            )
        )
        return hits.orderBy(*self._passed_through, "place")

    def cursor(self) -> Iterator[Row]:
        """Iterate over ``rows``, holding one partition at a time in driver memory."""
        return self.rows().toLocalIterator()

    def ids(self) -> DataFrame:
        """Return one row per request with its ``mode`` and ``ids``, the ordered keys on its page."""
        if self._extent.depth is None and self._extent.n_requests:
            raise ValueError(
                "ids() needs a limit or a page; use hits() for unlimited results"
            )
        page_ids = (
            self._on_distinct_pages(self._ranked())
            .groupBy(*_PAGE_KEYS)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(place, row_key))).row_key AS fetched"
                )
            )
        )
        return self._per_request(page_ids, _PAGE_KEYS, "left").selectExpr(
            *self._passed_through, "mode", "coalesce(fetched, array()) AS ids"
        )

    def totals(self) -> DataFrame:
        """Return one row per request with ``route``, ``mode``, ``page_total`` and ``total`` (0 for an empty page)."""
        request_counts = self._per_request(self._counts(), _LISTING_KEYS, "left")
        return request_counts.selectExpr(
            *self._passed_through, "route", "mode", *_TOTAL_EXPRS
        )

    def release(self) -> None:
        """Delete this search's tables from the shared directory. Call only after reading all returned DataFrames."""
        self._release()

    @property
    def _passed_through(self) -> list[Sql]:
        return [identifier(column) for column in self._request_columns]

    def _hit_columns(self, row_columns: tuple[str, ...]) -> list[Sql]:
        used_names = {*_OUTPUT_COLUMNS, *self._request_columns}
        select_exprs = []
        sources = {self._index.spec.key: "row_key"} | {
            name: f"fetched.{identifier(name)}" for name in row_columns
        }
        for name, source in sources.items():
            alias = name
            while alias in used_names or (alias != name and alias in sources):
                alias = f"row_{alias}"
            used_names.add(alias)
            select_exprs.append(f"{source} AS {identifier(alias)}")
        return [select_exprs[0], *_SCORE_COLUMNS, *select_exprs[1:]]

    def _ranked_and_counted(self) -> DataFrame:
        """Rank the hits and add ``n_hits``, reusing the ranking shuffle when pruning has left the hit lists short."""
        if self._extent.is_cut and self._extent.most_hits <= ordering.MAX_WINDOW_ROWS:
            return self._ranked(
                f"sum(stands_for) OVER (PARTITION BY {', '.join(_LISTING_KEYS)}) AS n_hits"
            )
        if self._batch.is_small:
            return self._ranked().join(
                F.broadcast(self._counts()), _LISTING_KEYS, "left"
            )
        return lookup_join(
            self._ranked(),
            self._counts(),
            _LISTING_KEYS,
            self._extent.most_ranked,
            "left",
        )

    def _ranked(self, *extra_exprs: Sql) -> DataFrame:
        hits = self._scored.selectExpr("*", *extra_exprs)
        order = order_by_score_desc("score", "row_key")
        if self._order:
            sort_exprs = [
                f"{key.expression} AS sort_{level}"
                for level, key in enumerate(self._order)
            ]
            hits = join_hit_context(hits, self._index, self._batch).selectExpr(
                "hit.*", *sort_exprs
            )
            order = [
                SortKey(f"sort_{level}", key.descending)
                for level, key in enumerate(self._order)
            ]
            order.append(order_by("row_key"))
        return with_row_numbers(
            hits, _LISTING_KEYS, order, self._extent.depth, self._extent.most_hits
        )

    def _paged(self, ranked: DataFrame) -> DataFrame:
        if self._extent.same_paging:
            return self._per_request(ranked, _LISTING_KEYS).where(_IS_ON_PAGE)
        return self._per_request(self._on_distinct_pages(ranked), _PAGE_KEYS)

    def _on_distinct_pages(self, ranked: DataFrame) -> DataFrame:
        """Select each distinct page from its hit list once, however many requests ask for it.

        A page joins only the chunks of positions that it overlaps, so paging through a long hit list stays linear.
        """
        page_end = f"least(paging.last_place, {self._extent.most_hits}L)"
        chunk_ids = f"sequence(paging.skipped div {POSITIONS_PER_CHUNK}, {page_end} div {POSITIONS_PER_CHUNK})"
        pages = (
            self._requests.where(f"paging.skipped < {page_end}")
            .select(*_PAGE_KEYS)
            .distinct()
        )
        return (
            ranked.selectExpr("*", f"place div {POSITIONS_PER_CHUNK} AS stretch")
            .join(
                pages.selectExpr("*", f"explode({chunk_ids}) AS stretch"),
                [*_LISTING_KEYS, "stretch"],
            )
            .where(_IS_ON_PAGE)
            .drop("stretch")
        )

    def _fetching(
        self, hits: DataFrame, n_hits: int, row_columns: tuple[str, ...]
    ) -> DataFrame:
        if not row_columns:
            return hits
        row_struct = f"struct({', '.join(map(identifier, row_columns))}) AS fetched"
        rows = self._index.partners(
            hits, n_hits, lambda index: index.keyed_rows(row_struct, *index.layer)
        )
        return broadcast_if_few(hits, n_hits).join(rows, "row_key")

    def _counts(self) -> DataFrame:
        """Return ``n_hits`` per hit list. Spark eliminates an outer join to this if no total is selected."""
        return self._scored.groupBy(*_LISTING_KEYS).agg(
            F.expr("sum(stands_for) AS n_hits")
        )

    def _per_request(
        self, results: DataFrame, keys: list[str], how: str = "inner"
    ) -> DataFrame:
        return lookup_join(
            self._requests, results, keys, self._batch.most_requests, how
        )
