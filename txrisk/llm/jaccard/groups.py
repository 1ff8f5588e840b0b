"""Task-local operations on one or two groups of token sets: prefix filtering, overlap bounds and verification."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from txrisk.llm.jaccard.shingles import Similarity, sorted_unique

_CELLS_PER_PRODUCT = 2**20


@dataclass(frozen=True)
class Group:
    """A group of token sets stored in one flat array, along with their sorted union."""

    set_ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    union: np.ndarray

    @classmethod
    def from_arrow(cls, content: pa.StructScalar) -> "Group":
        """Build a group from a value in the `content` column of the groups table."""
        members = content["members"].values
        tokens = members.field("tokens")
        sizes = tokens.value_lengths().to_numpy().astype(np.int64)
        union = content["token_union"].values.to_numpy()
        return cls(
            members.field("set_id").to_numpy(),
            sizes,
            tokens.flatten().to_numpy(),
            union,
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the member set that each entry of `tokens` belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def prefix_cells(
        self, shared_tokens: np.ndarray, n_groups: np.ndarray, similarity: Similarity
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prefix-filter this group's matrix row, returning the tokens to index and a mask of those to probe with.

        `shared_tokens` are the tokens that also occur in other groups, in ascending order, and `n_groups` their column
        sums. With tokens ranked from rare to common, the first token shared by two similar sets precedes the rest of
        their overlap. Each member can therefore skip its most frequent tokens, and the smaller set can skip more.
        """
        rarity_order = np.lexsort((shared_tokens, n_groups))
        positions, is_shared = _search_sorted(self.tokens, shared_tokens)
        owners = self.owners[is_shared]
        ranks = np.argsort(rarity_order)[positions[is_shared]]
        ranks = ranks[np.lexsort((ranks, owners))]
        n_remaining = np.cumsum(np.bincount(owners))[owners] - np.arange(len(owners))
        index_ranks = sorted_unique(
            ranks[n_remaining >= similarity.least_overlap(self.sizes)[owners]]
        )
        probe_ranks = ranks[
            n_remaining >= similarity.least_overlap_with_larger(self.sizes)[owners]
        ]
        return shared_tokens[rarity_order[index_ranks]], np.isin(
            index_ranks, probe_ranks
        )

    def open_for(
        self, queries: "Group", similarity: Similarity
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all similar pairs between the sets in `queries` and this group, as two arrays of set ids.

        A query's overlap with the union is an upper bound on its overlap with any member, so only queries whose
        bound meets the threshold are compared with the members.
        """
        columns, in_union = _search_sorted(queries.tokens, self.union)
        upper_bounds = np.bincount(
            queries.owners[in_union], minlength=len(queries.sizes)
        )
        upper_bounds = np.minimum(upper_bounds, self.sizes.max())
        is_candidate = similarity.links(
            upper_bounds, queries.sizes, np.maximum(upper_bounds, self.sizes.min())
        )
        if not is_candidate.any():
            return self.set_ids[:0], self.set_ids[:0]

        token_mask = in_union & is_candidate[queries.owners]
        query_cells = queries.owners[token_mask], columns[token_mask]
        member_cells = self.owners, np.searchsorted(self.union, self.tokens)
        overlaps = np.zeros((len(queries.sizes), len(self.sizes)), np.int64)
        # In a self-comparison, skip tokens unique to one member: they add no overlap between different members.
        token_counts = np.bincount(member_cells[1])
        shared_columns = sorted_unique(
            query_cells[1][token_counts[query_cells[1]] > (queries is self)]
        )
        chunk_size = max(_CELLS_PER_PRODUCT // max(overlaps.shape), 1)
        for start in range(0, len(shared_columns), chunk_size):
            chunk = shared_columns[start : start + chunk_size]
            product = (
                _to_dense_matrix(query_cells, len(queries.sizes), chunk)
                @ _to_dense_matrix(member_cells, len(self.sizes), chunk).T
            )
            overlaps += product.astype(np.int64)
        query_idx, member_idx = np.nonzero(
            similarity.links(overlaps, queries.sizes[:, None], self.sizes)
        )
        return queries.set_ids[query_idx], self.set_ids[member_idx]


def spanning_links(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to one per node, from the minimum id of its component, preserving the connected components."""
    ids = sorted_unique(np.concatenate([src, dst]))
    src = np.searchsorted(ids, src)
    dst = np.searchsorted(ids, dst)
    roots = np.arange(len(ids))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return ids[roots], ids


def _search_sorted(
    values: np.ndarray, sorted_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's position in a non-empty sorted array, and a mask of the values that were found."""
    positions = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return positions, sorted_array[positions] == values


def _to_dense_matrix(
    cells: tuple[np.ndarray, np.ndarray], n_rows: int, selected_columns: np.ndarray
) -> np.ndarray:
    rows, columns = cells
    positions, is_selected = _search_sorted(columns, selected_columns)
    matrix = np.zeros((n_rows, len(selected_columns)), np.float32)
    matrix[rows[is_selected], positions[is_selected]] = 1
    return matrix
