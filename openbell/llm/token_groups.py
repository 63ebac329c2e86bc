"""One shard of the token-group matrix, searched inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from openbell.llm.shingles import SimilarityConfig
from openbell.llm.text import find_matching_indices, lengths_to_offsets


class TokenGroupMatrix:
    """Groups of documents, and for each shingle the groups whose union holds it.

    Args:
        members: A row per document: its `doc_id`, `group_id` and `n_shingles`, and those of its
            `shingles` that a query may have too.
    """

    def __init__(self, members: pa.Table, similarity: SimilarityConfig) -> None:
        members = members.sort_by("group_id")
        self.similarity = similarity
        self.doc_ids = members["doc_id"].to_numpy()
        self.sizes = members["n_shingles"].to_numpy()
        self.shingles = pc.list_flatten(members["shingles"]).to_numpy()
        self.offsets = lengths_to_offsets(
            pc.list_value_length(members["shingles"]).to_numpy()
        )
        self.group_ids, firsts = np.unique(
            members["group_id"].to_numpy(), return_index=True
        )
        self.firsts = np.append(firsts, len(self.sizes))
        self.smallest = np.minimum.reduceat(self.sizes, firsts)

        owners = np.repeat(np.arange(len(firsts)), np.diff(self.offsets[self.firsts]))
        order = np.argsort(self.shingles, kind="stable")
        tokens = self.shingles[order]
        groups = owners[order]
        is_new = np.append(
            True, (tokens[1:] != tokens[:-1]) | (groups[1:] != groups[:-1])
        )
        self.cell_tokens = tokens[is_new]
        self.cell_groups = groups[is_new]

    def qualifying(self, query: np.ndarray, size: int) -> np.ndarray:
        """The groups that may hold a link. No member shares more with a query than its union."""
        cells, _ = find_matching_indices(self.cell_tokens, query)
        bound = np.bincount(self.cell_groups[cells], minlength=len(self.group_ids))
        return np.flatnonzero(
            self.similarity.links(bound, size, np.maximum(self.smallest, bound))
        )

    def open(
        self, group: int, query: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare a query with each member of a group: those that link, and their overlaps."""
        first, end = self.firsts[group : group + 2]
        start = self.offsets[first]
        found = np.isin(self.shingles[start : self.offsets[end]], query)
        common = np.add.reduceat(found, self.offsets[first:end] - start, dtype=np.int64)
        linked = np.flatnonzero(
            self.similarity.links(common, size, self.sizes[first:end])
        )
        return first + linked, common[linked]


def link_documents(
    queries: pa.Table, members: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Every link between a query and another document, with the smaller id first."""
    matrix = TokenGroupMatrix(members, similarity)
    found = [np.empty((4, 0), np.int64)]
    for own, size, query in _iter_queries(queries, queries["doc_id"].to_numpy()):
        for group in matrix.qualifying(query, size):
            linked, common = matrix.open(group, query, size)
            others = matrix.doc_ids[linked]
            union = size + matrix.sizes[linked] - common
            links = np.stack(
                [np.minimum(own, others), np.maximum(own, others), common, union]
            )
            found.append(links[:, others != own])
    return pa.table(
        list(np.hstack(found)), names=["doc_id", "other_id", "n_common", "n_union"]
    )


def link_groups(
    queries: pa.Table, members: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Pairs of groups with a link between them, leaving out pairs that earlier ones connect."""
    matrix = TokenGroupMatrix(members, similarity)
    query_groups = queries["group_id"].to_numpy()
    ids = np.union1d(matrix.group_ids, query_groups)
    places = np.searchsorted(ids, matrix.group_ids)
    component = np.arange(len(ids))
    pairs = []
    for own, size, query in _iter_queries(queries, np.searchsorted(ids, query_groups)):
        groups = matrix.qualifying(query, size)
        while len(groups := groups[component[places[groups]] != component[own]]):
            group, groups = groups[0], groups[1:]
            if len(matrix.open(group, query, size)[0]):
                component[component == component[places[group]]] = component[own]
                pairs.append((ids[own], matrix.group_ids[group]))
    group_ids, other_ids = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table({"group_id": group_ids, "other_id": other_ids})


def _iter_queries(
    queries: pa.Table, labels: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    sets = (shingles.values.to_numpy() for shingles in queries["shingles"])
    return zip(labels, queries["n_shingles"].to_numpy(), sets)
