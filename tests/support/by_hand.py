"""Brute-force reference implementations of the iterative algorithms."""

from collections import Counter, defaultdict


def components(edges):
    groups = {}
    for edge in edges:
        merged = set().union(
            *(groups.get(node, {node}) for node in edge if node is not None)
        )
        groups.update(dict.fromkeys(merged, merged))
    return [(node, min(group), len(group)) for node, group in groups.items()]


def page_rank(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes - set(out_degree)) / len(nodes)
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def elo(results):
    """Return each team's Elo rating, match count and active month count from `(month, loser, winner)` rows."""
    ratings = defaultdict(lambda: 1500.0)
    matches = Counter()
    months = Counter()
    for month in sorted({month for month, _, _ in results}):
        residuals = defaultdict(list)
        for loser, winner in (result[1:] for result in results if result[0] == month):
            for team, opponent, score in ((winner, loser, 1), (loser, winner, 0)):
                expected = 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
                residuals[team].append(score - expected)
        for team, values in residuals.items():
            ratings[team] += 64 * sum(values) / len(values)
            matches[team] += len(values)
            months[team] += 1
    return {
        team: (rating, matches[team], months[team]) for team, rating in ratings.items()
    }
