"""Brute-force checks for drug combinations, collaboration graphs, study similarity and sponsor name clustering."""

import math
from collections import Counter
from itertools import combinations

from tests.support.compare import assert_rows
from tests.support.plain import Tables, group_by


def check_intervention_combinations(result, data):
    sets = [sorted(study.drugs) for study in data.current.values() if study.drugs]
    counts = Counter(
        names
        for drugs in sets
        for n in range(2, len(drugs) + 1)
        for names in combinations(drugs, n)
    )
    frequent = {
        names: n for names, n in counts.items() if n >= 3 and n * 500 >= len(sets)
    }
    assert_rows(
        result,
        [
            (" + ".join(names), len(names), n, n / len(sets))
            for names, n in frequent.items()
        ],
    )


def _build_adjacency(data: Tables) -> dict[str, Counter]:
    graph = {
        name: Counter()
        for s in data.current.values()
        for name in {s.sponsor, *s.collaborators}
        if name
    }
    for study in data.current.values():
        for collaborator in (
            study.collaborators - {study.sponsor} if study.sponsor else ()
        ):
            graph[study.sponsor][collaborator] += 1
            graph[collaborator][study.sponsor] += 1
    return graph


def compute_hop_distances(source, links) -> dict:
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in links[node]:
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return hops


def components(links) -> dict:
    """Map each node to the list of nodes in its connected component."""
    component_by_node = {}
    for node in links:
        if node not in component_by_node:
            members = list(compute_hop_distances(node, links))
            component_by_node.update(dict.fromkeys(members, members))
    return component_by_node


def check_collaboration_components(result, data):
    graph = _build_adjacency(data)
    assert_rows(
        result,
        [
            (name, min(group), len(group), len(graph[name]))
            for name, group in components(graph).items()
        ],
    )


def check_organization_rank(result, data):
    graph = _build_adjacency(data)
    scores = {name: 1 / len(graph) for name in graph}
    for _ in range(20):
        dangling_mass = sum(score for name, score in scores.items() if not graph[name])
        contribs = {
            name: scores[name] / neighbors.total()
            for name, neighbors in graph.items()
            if neighbors
        }
        scores = {
            name: (0.15 + 0.85 * dangling_mass) / len(graph)
            + 0.85 * sum(contribs[v] * w for v, w in neighbors.items())
            for name, neighbors in graph.items()
        }
    rows = result.collect()
    assert_rows(
        [row[:2] for row in rows],
        [(name, neighbors.total()) for name, neighbors in graph.items()],
    )
    assert all(math.isclose(row.score, scores[row.organization]) for row in rows)


def check_collaboration_distance(result, data):
    graph = _build_adjacency(data)
    n_studies = Counter(
        study.sponsor for study in data.current.values() if study.sponsor
    )
    hops = (
        compute_hop_distances(
            min(n_studies, key=lambda name: (-n_studies[name], name)), graph
        )
        if n_studies
        else {}
    )
    predecessors = {
        name: [neighbor for neighbor in graph[name] if hops[neighbor] < hops[name]]
        for name in hops
    }
    assert_rows(
        result,
        [
            (name, hops.get(name), min(predecessors.get(name, []), default=None))
            for name in graph
        ],
    )


def within_one_edit(first: str, second: str) -> bool:
    short, long = sorted((first, second), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) <= 1
    return len(long) - len(short) == 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )


def check_sponsor_name_clusters(result, data):
    n_studies = Counter(
        study.sponsor for study in data.current.values() if study.sponsor
    )
    graph = {
        name: [
            other for other in n_studies if within_one_edit(name.lower(), other.lower())
        ]
        for name in n_studies
    }
    expected = [
        (
            name,
            n_studies[name],
            min(group, key=lambda name: (-n_studies[name], name)),
            sum(map(n_studies.get, group)),
        )
        for name, group in components(graph).items()
    ]
    assert_rows(result, expected)


def find_nearest_neighbors(
    sets: dict[str, set], k: int, threshold: float
) -> list[tuple]:
    rows = []
    for item, terms in sets.items():
        scored = [
            (-len(terms & sets[other]) / len(terms | sets[other]), other)
            for other in sets
            if other != item
        ]
        top_k = sorted(candidate for candidate in scored if -candidate[0] >= threshold)[
            :k
        ]
        rows += [
            (item, other, -score, rank)
            for rank, (score, other) in enumerate(top_k, start=1)
        ]
    return rows


def assert_approximate_neighbors(
    result, sets: dict[str, set], k: int, threshold: float, share: float
) -> None:
    """Assert Jaccard scores are exact, correctly ranked and sum to at least `share` of the exact top-k total."""
    rows = sorted(result.collect(), key=lambda row: (row[0], -row[2], row[1]))
    for item, neighbors in group_by(rows, lambda row: row[0]).items():
        assert [row[3] for row in neighbors] == list(range(1, k + 1))[: len(neighbors)]
        assert len({item, *(row[1] for row in neighbors)}) == len(neighbors) + 1
    assert all(
        score == len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold
        for a, b, score, _ in rows
    )
    assert sum(row[2] for row in rows) >= share * sum(
        row[2] for row in find_nearest_neighbors(sets, k, threshold)
    )


def check_similar_trials(result, data):
    sets = {
        nct_id: study.conditions | study.keywords | study.drugs
        for nct_id, study in data.current.items()
    }
    assert_approximate_neighbors(
        result,
        {nct_id: terms for nct_id, terms in sets.items() if len(terms) >= 3},
        5,
        0.6,
        0.99,
    )
