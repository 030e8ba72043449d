"""Graph algorithms that run on one block per task. Spark partitions the graph and shuffles results between blocks."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Serialise this module with each task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of values a search holds in memory. Each source needs one per node and up to one per edge.
_CELLS_AT_ONCE = 4_000_000
_WORTHWHILE_SHRINKAGE = 0.98
_EDGE = ["tail", "head", "seconds"]

# Building shortcuts takes one search per port (a stop or boundary node), which is too costly above this many ports.
_MOST_LINKED_PORTS = 8192
_PORTS_AT_ONCE = 128

BLOCK_EDGES = "scenario string, block int, tail long, head long, seconds double"

# exit_port and exit_block are parallel arrays that pair a port's index with another block containing the same node.
PACKED_BLOCK = (
    "scenario string, block int, tail array<long>, head array<long>, seconds array<double>, "
    "port array<long>, stop array<boolean>, exit_port array<long>, exit_block array<int>"
)

# Times from a batch of sources to a block's ports: updates from a neighbour, or known times at stops or other ports.
PORT_TIMES = "scenario string, block int, batch int, kind string, source array<long>, node array<long>, seconds array<double>"
OFFER = "offer"
AT_STOP = "stop"
AT_BORDER = "border"


def label_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each node with the smallest node id in its connected component within the block."""
    frames = list(batches)
    if not frames:
        return
    for scenario, edges in pd.concat(frames).groupby("scenario", sort=False):
        nodes, endpoints = np.unique(
            edges[["tail", "head"]].to_numpy(), return_inverse=True
        )
        endpoints = endpoints.reshape(-1, 2)
        label = np.arange(len(nodes))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(label, endpoints.max(axis=1), endpoints.min(axis=1))
            while not np.array_equal(compressed := label[label], label):
                label = compressed
            endpoints = label[endpoints]
        yield pd.DataFrame({"scenario": scenario, "node": nodes, "label": nodes[label]})


def pack_block(key: tuple, edges: pd.DataFrame, ports: pd.DataFrame) -> pd.DataFrame:
    """Pack a block's contracted edges and exits into one ``PACKED_BLOCK`` row, preserving port-to-port distances."""
    if ports.empty:
        return pd.DataFrame()
    ports = ports.sort_values("node")
    graph = contract_nodes(edges[_EDGE], ports["node"].to_numpy())
    exit_port = np.repeat(np.arange(len(ports)), ports["blocks"].map(len))
    exit_block = np.concatenate(ports["blocks"].to_numpy())
    is_exit = exit_block != key[1]
    columns = [
        *(graph[name] for name in _EDGE),
        ports["node"],
        ports["stop"],
        exit_port[is_exit],
        exit_block[is_exit],
    ]
    return pd.DataFrame([(*key, *map(np.asarray, columns))])


def build_boundary_shortcuts(
    limit: float, key: tuple, edges: pd.DataFrame, ports: pd.DataFrame
) -> pd.DataFrame:
    """Return ``BLOCK_EDGES`` for the shortest port-to-port paths within ``limit`` seconds that pass no other port.

    Falls back to the contracted graph if there are too many ports or the shortcuts outnumber the block's edges.
    """
    if ports.empty:
        return pd.DataFrame()
    port_nodes = ports["node"].to_numpy()
    graph = contract_nodes(edges[_EDGE], port_nodes)
    paths = (
        _find_direct_paths(graph, port_nodes, limit, len(edges))
        if len(port_nodes) <= _MOST_LINKED_PORTS
        else None
    )
    # Self-loops keep each stop reachable from itself even if it has no remaining edges.
    stops = port_nodes[ports["stop"].to_numpy()]
    self_loops = pd.DataFrame({"tail": stops, "head": stops, "seconds": 0.0})
    return pd.concat([graph if paths is None else paths, self_loops]).assign(
        scenario=key[0], block=key[1]
    )


def _find_direct_paths(
    edges: pd.DataFrame, ports: np.ndarray, limit: float, max_paths: int
) -> pd.DataFrame | None:
    """Return the direct port-to-port paths, or None as soon as their count exceeds ``max_paths``."""
    node_idx = pd.factorize(np.concatenate([ports, edges["tail"], edges["head"]]))[0]
    port_idx, (tail, head) = node_idx[: len(ports)], node_idx[len(ports) :].reshape(
        2, -1
    )
    # Redirect each port's incoming edges to a sink node with a negative id, so paths cannot pass through the port.
    graph = {
        "tail": tail,
        "head": np.where(head < len(ports), ~head, head),
        "seconds": edges["seconds"].to_numpy(),
    }
    graph = pd.DataFrame(graph).sort_values("tail")
    paths = []
    for batch in np.split(
        port_idx, range(_PORTS_AT_ONCE, len(port_idx), _PORTS_AT_ONCE)
    ):
        times = _propagate_times(
            graph, batch, np.where(np.eye(len(batch)), 0, np.inf), ~port_idx, limit
        )
        times[np.arange(len(batch)), batch] = np.inf
        row, column = np.nonzero(np.isfinite(times))
        paths.append(
            pd.DataFrame(
                {
                    "tail": ports[batch[row]],
                    "head": ports[column],
                    "seconds": times[row, column],
                }
            )
        )
        if sum(map(len, paths)) > max_paths:
            return None
    return pd.concat(paths)


def contract_nodes(edges: pd.DataFrame, protected_nodes: np.ndarray) -> pd.DataFrame:
    """Replace nodes with shortcuts wherever the edge count does not grow, preserving all remaining distances.

    This removes dead ends, intermediate road nodes and three-way junctions, except for ``protected_nodes``. Each pass
    contracts a random independent set of nodes, and passes repeat while they shrink the block enough.
    """
    nodes, endpoints = np.unique(
        edges[["tail", "head"]].to_numpy().T, return_inverse=True
    )
    (tail, head), seconds = endpoints.reshape(2, -1), edges["seconds"].to_numpy()
    removable = ~np.isin(nodes, protected_nodes)
    rng = np.random.default_rng(0)
    previous_size = np.inf
    while True:
        by_time = np.flatnonzero(tail != head)[np.argsort(seconds[tail != head])]
        edge_keys, fastest = np.unique(
            (tail * len(nodes) + head)[by_time], return_index=True
        )
        (tail, head), seconds = (
            np.divmod(edge_keys, len(nodes)),
            seconds[by_time[fastest]],
        )
        if len(edge_keys) >= _WORTHWHILE_SHRINKAGE * previous_size:
            return pd.DataFrame(
                {"tail": nodes[tail], "head": nodes[head], "seconds": seconds}
            )
        previous_size = len(edge_keys)
        two_way = tail[np.isin(head * len(nodes) + tail, edge_keys, assume_unique=True)]
        out_degree, in_degree, u_turns = (
            np.bincount(end, minlength=len(nodes)) for end in (tail, head, two_way)
        )
        selected = removable & (
            in_degree * out_degree - u_turns <= in_degree + out_degree
        )
        priority = rng.permutation(len(nodes))
        conflicts = selected[tail] & selected[head]
        selected[np.where(priority[tail] < priority[head], tail, head)[conflicts]] = (
            False
        )
        incoming = np.flatnonzero(selected[head])
        fan_out = out_degree[head[incoming]]
        outgoing = np.repeat(
            out_degree.cumsum()[head[incoming]] - fan_out.cumsum(), fan_out
        ) + np.arange(fan_out.sum())
        incoming = np.repeat(incoming, fan_out)
        retained = ~(selected[tail] | selected[head])
        seconds = np.concatenate(
            [seconds[retained], seconds[incoming] + seconds[outgoing]]
        )
        tail, head = np.concatenate([tail[retained], tail[incoming]]), np.concatenate(
            [head[retained], head[outgoing]]
        )


def apply_distance_updates(
    limit: float, key: tuple, packed: pd.DataFrame, port_times: pd.DataFrame
) -> pd.DataFrame:
    """Propagate updates that improve a block's known times, up to ``limit`` seconds.

    Returns all the block's best times, which replace its previous state, and updates for neighbouring blocks.
    """
    scenario, block_id, batch = key
    block = packed.iloc[0]
    sources = np.unique(np.concatenate(port_times["source"].to_numpy()))
    known, updates = np.full((2, len(sources), len(block["port"])), np.inf)
    for entry in port_times.itertuples():
        indices = sources.searchsorted(entry.source), block["port"].searchsorted(
            entry.node
        )
        np.minimum.at(updates if entry.kind == OFFER else known, indices, entry.seconds)
    times = _propagate_times(
        block,
        block["port"],
        np.where(updates < known, updates, np.inf),
        block["port"],
        limit,
    )
    times = np.minimum(known, times)

    def build_entry(
        to_block: int, kind: str, mask: np.ndarray, ports: np.ndarray
    ) -> tuple:
        row, column = np.nonzero(mask[:, ports])
        return (
            scenario,
            to_block,
            batch,
            kind,
            sources[row],
            block["port"][ports[column]],
            times[row, ports[column]],
        )

    reached = np.isfinite(times)
    improved_locally = times < np.minimum(known, updates)
    entries = [
        build_entry(block_id, AT_STOP, reached, np.flatnonzero(block["stop"])),
        build_entry(block_id, AT_BORDER, reached, np.flatnonzero(~block["stop"])),
        *(
            build_entry(
                neighbour,
                OFFER,
                improved_locally,
                block["exit_port"][block["exit_block"] == neighbour],
            )
            for neighbour in np.unique(block["exit_block"])
        ),
    ]
    return pd.DataFrame([entry for entry in entries if len(entry[-1])])


def search_block(key: tuple, edges: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """Propagate ``starts`` through a block and return the shortest time from each source to each reachable head."""
    (source_idx, sources), (node_idx, start_nodes) = (
        starts["source"].factorize(),
        starts["node"].factorize(),
    )
    initial = np.full((len(sources), len(start_nodes)), np.inf)
    heads = edges["head"].unique()
    np.minimum.at(initial, (source_idx, node_idx), starts["seconds"].to_numpy())
    times = _propagate_times(edges, start_nodes, initial, heads)
    row, column = np.nonzero(np.isfinite(times))
    reached = {
        "source": sources[row],
        "node": heads[column],
        "seconds": times[row, column],
    }
    return pd.DataFrame({"scenario": key[0], **reached})


def _propagate_times(
    edges: pd.DataFrame | pd.Series,
    starts: np.ndarray,
    initial: np.ndarray,
    targets: np.ndarray,
    limit: float = np.inf,
) -> np.ndarray:
    """Propagate each source's ``initial`` times from ``starts`` to ``targets``, batching sources to bound memory."""
    by_tail = np.argsort(edges["tail"])
    tails, heads, costs = (np.asarray(edges[name])[by_tail] for name in _EDGE)
    nodes = np.unique(np.concatenate([tails, heads, starts, targets]))
    offsets = nodes.searchsorted(tails).searchsorted(np.arange(len(nodes) + 1))
    heads = nodes.searchsorted(heads)
    result = np.full((len(initial), len(targets)), np.inf)
    active = np.flatnonzero(np.isfinite(initial).any(axis=1))
    batch_size = max(1, _CELLS_AT_ONCE // (len(nodes) + len(costs)))
    for batch in np.split(active, range(batch_size, len(active), batch_size)):
        times = np.full((len(batch), len(nodes)), np.inf)
        times[:, nodes.searchsorted(starts)] = initial[batch]
        _relax_edges(times.ravel(), offsets, heads, costs, limit)
        result[batch] = times[:, nodes.searchsorted(targets)]
    return result


def _relax_edges(
    times: np.ndarray,
    offsets: np.ndarray,
    heads: np.ndarray,
    costs: np.ndarray,
    limit: float,
) -> None:
    """Relax edges up to ``limit`` until convergence, updating the flattened source-by-node ``times`` in place.

    Each pass expands the half of the frontier with the lowest times, as these rarely improve again.
    """
    in_frontier = np.isfinite(times)
    frontier = np.flatnonzero(in_frontier)
    while len(frontier):
        lower_half = times[frontier] <= np.median(times[frontier])
        cells = frontier[lower_half]
        frontier = frontier[~lower_half]
        in_frontier[cells] = False
        node = cells % (len(offsets) - 1)
        degree = offsets[node + 1] - offsets[node]
        edge = np.repeat(offsets[node + 1] - degree.cumsum(), degree) + np.arange(
            degree.sum()
        )
        targets = np.repeat(cells - node, degree) + heads[edge]
        updates = np.repeat(times[cells], degree) + costs[edge]
        improved = np.flatnonzero((updates < times[targets]) & (updates <= limit))
        targets = targets[improved]
        np.minimum.at(times, targets, updates[improved])
        activated = pd.unique(targets[~in_frontier[targets]])
        in_frontier[activated] = True
        frontier = np.concatenate([frontier, activated])
