"""Single-machine reference implementations that share no code with the library."""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping
from itertools import combinations

import numpy as np

from tests.support import CART_EVENT_NAME, VIEW_NAME

REGULARIZATION = 0.01

Baskets = Mapping[int, set[str]]


def parse_user_id(event: dict) -> int | None:
    """Return the event's user ID, or ``None`` if the event is invalid."""
    if (
        event["p_id"]
        and re.fullmatch("[+-]?[0-9]+", event["u_id"] or "")
        and -(2**31) <= int(event["u_id"]) < 2**31
    ):
        return int(event["u_id"])
    return None


def build_baskets(events: Iterable[dict]) -> Baskets:
    baskets = defaultdict(set)
    for event in events:
        if parse_user_id(event) is not None:
            baskets[parse_user_id(event)].add(event["p_id"])
    return dict(baskets)


def parse_log_events(log_lines: Iterable[dict]) -> list[dict]:
    events = []
    for line in log_lines:
        fields = line["line"].split(",")
        for event_type, name in (("view", VIEW_NAME), ("addtocart", CART_EVENT_NAME)):
            if name in line["line"] and len(fields) >= 15:
                key_fields = {
                    "event_time": fields[2],
                    "u_id": fields[4],
                    "p_id": fields[8],
                    "c_id": fields[14],
                }
                metadata = {
                    "row_key": "_".join(key_fields.values()),
                    "loaded_at": line["delivered_at"],
                }
                events.append(
                    {
                        "event_type": event_type,
                        "line_id": line["line_id"],
                        **key_fields,
                        **metadata,
                    }
                )
    return events


def split_leave_last_out(events: Iterable[dict]) -> tuple[Baskets, dict[int, str]]:
    """Return the training baskets and the held-out latest product of each user with more than one product."""
    histories = defaultdict(dict)
    for event in sorted(
        events, key=lambda event: (event["loaded_at"], event["row_key"])
    ):
        if parse_user_id(event) is not None:
            histories[parse_user_id(event)].setdefault(event["p_id"])
    held_out = {
        user: list(products)[-1]
        for user, products in histories.items()
        if len(products) > 1
    }
    return {
        user: set(products) - {held_out.get(user)}
        for user, products in histories.items()
    }, held_out


def count_product_users(baskets: Baskets) -> Counter:
    return Counter(product for products in baskets.values() for product in products)


def pair_counts(baskets: Baskets) -> Counter:
    return Counter(
        pair
        for products in baskets.values()
        for pair in combinations(sorted(products), 2)
    )


def find_frequent_itemsets(
    baskets: Baskets, min_users: int
) -> dict[tuple[str, ...], int]:
    itemsets = {}
    stack = [((), list(baskets.values()))]
    while stack:
        items, transactions = stack.pop()
        for product, n in Counter(
            p for basket in transactions for p in basket if not items or p > items[-1]
        ).items():
            if n >= min_users:
                itemsets[*items, product] = n
                stack.append(
                    (
                        (*items, product),
                        [basket for basket in transactions if product in basket],
                    )
                )
    return itemsets


def first(scores: Mapping, n: int, excluded: Collection = ()) -> list:
    """Return the top ``n`` keys by score, breaking ties by ascending key."""
    return sorted(
        (key for key in scores if key not in excluded),
        key=lambda key: (-scores[key], key),
    )[:n]


def similar_lists(
    baskets: Baskets, support: float, n: int
) -> dict[str, dict[str, int]]:
    """Return each product's top ``n`` neighbors in rank order, with their shared user counts."""
    neighbors = defaultdict(dict)
    threshold = support * count_product_users(baskets).total()
    for (a, b), n_users in pair_counts(baskets).items():
        if n_users > threshold:
            neighbors[a][b] = neighbors[b][a] = n_users
    return {
        product: {sim: counts[sim] for sim in first(counts, n)}
        for product, counts in neighbors.items()
    }


def get_valid_rebuilds(requests: Iterable[dict]) -> list[tuple]:
    """Return valid rebuilds as ``(requested_at, request_id, max_sims, pair_support)`` in the order they take effect."""
    valid_rebuilds = []
    for request in requests:
        max_sims = 3 if request["max_sims"] is None else request["max_sims"]
        support = 0.07 if request["pair_support"] is None else request["pair_support"]
        if max_sims >= 1 and 0 <= support <= 1:
            valid_rebuilds.append(
                (request["requested_at"], request["request_id"], max_sims, support)
            )
    return sorted(valid_rebuilds)


def is_complete_answer(
    products: list[str], request: dict, baskets: Baskets, catalog: set[str]
) -> bool:
    """Check that an answer has as many distinct products as the request allows, excluding viewed and current items."""
    if request["user_id"] not in baskets:
        return not products
    eligible = (
        catalog - baskets[request["user_id"]] - set(request["current_items"] or ())
    )
    return (
        len(products)
        == len(eligible.intersection(products))
        == min(max(request["n_wanted"] or 0, 0), len(eligible))
    )


class BruteForceIndex:
    """Exact search index that ranks item vectors by their dot product with a query."""

    def __init__(self, vectors: Mapping):
        self.items = sorted(vectors)
        self.matrix = np.array([vectors[item] for item in self.items], dtype=float)

    def best(self, query: Iterable[float], n: int, excluded: Collection = ()) -> dict:
        """Return the top ``n`` items in rank order, with their scores."""
        scores = (self.matrix * np.array(query, dtype=float)).sum(axis=1)
        top_indices = np.argsort(-scores.round(9), kind="stable")[: n + len(excluded)]
        return dict(
            [
                (self.items[i], float(scores[i]))
                for i in top_indices
                if self.items[i] not in excluded
            ][:n]
        )

    def is_best_answer(
        self, products: list[str], request: dict, baskets: Baskets, user_vecs: Mapping
    ) -> bool:
        """Check that the products' scores match those of the top eligible products, rank by rank."""
        if not products:
            return True
        query = user_vecs[request["user_id"]]
        scores = dict(zip(self.items, self.matrix @ user_vecs[request["user_id"]]))
        expected = self.best(
            query,
            len(products),
            baskets[request["user_id"]] | set(request["current_items"] or ()),
        )
        return np.allclose(
            [scores[product] for product in products],
            list(expected.values()),
            rtol=0,
            atol=2e-9,
        )


def solve(interactions: Mapping, fixed_vecs: Mapping) -> dict:
    """Solve for the loss-minimizing vector of each key in ``interactions`` that has a neighbor in ``fixed_vecs``."""
    matrix = np.array(list(fixed_vecs.values()), dtype=float)
    gram, solved_vecs = matrix.T @ matrix, {}
    for key, neighbors in interactions.items():
        neighbor_vecs = np.array(
            [fixed_vecs[neighbor] for neighbor in neighbors if neighbor in fixed_vecs],
            dtype=float,
        )
        if len(neighbor_vecs):
            lhs = (
                gram
                + neighbor_vecs.T @ neighbor_vecs
                + REGULARIZATION * len(neighbor_vecs) * np.eye(len(gram))
            )
            solved_vecs[key] = np.linalg.solve(lhs, 2 * neighbor_vecs.sum(axis=0))
    return solved_vecs


def group_users_by_product(baskets: Baskets) -> dict[str, list[int]]:
    users_by_product = defaultdict(list)
    for user, basket in baskets.items():
        for product in basket:
            users_by_product[product].append(user)
    return users_by_product


def iterate(baskets: Baskets, product_vecs: Mapping) -> tuple[dict, dict]:
    """Run one alternating least squares (ALS) iteration and return the new user and product vectors."""
    user_vecs = solve(baskets, product_vecs)
    return user_vecs, solve(group_users_by_product(baskets), user_vecs)


def fit(
    baskets: Baskets,
    n_factors: int = 30,
    n_iterations: int = 20,
    start: np.ndarray | None = None,
) -> tuple[dict, dict]:
    """Fit ALS, solving for products first. Initial user vectors are ``start`` or random, scaled to unit length."""
    start = (
        np.random.default_rng(1).normal(size=(len(baskets), n_factors))
        if start is None
        else start
    )
    user_vecs = dict(zip(baskets, start / np.linalg.norm(start, axis=1, keepdims=True)))
    for _ in range(n_iterations):
        product_vecs = solve(group_users_by_product(baskets), user_vecs)
        user_vecs = solve(baskets, product_vecs)
    return user_vecs, product_vecs


def loss(baskets: Baskets, user_vecs: Mapping, product_vecs: Mapping) -> float:
    """Compute the model's loss from the dense score matrix."""
    if not baskets:
        return 0.0
    seen = np.array(
        [[product in baskets[user] for product in product_vecs] for user in user_vecs]
    )
    left, right = (
        np.array(list(vectors.values()), dtype=float)
        for vectors in (user_vecs, product_vecs)
    )
    scores = left @ right.T
    penalty = seen.sum(axis=1) @ np.square(left).sum(axis=1) + seen.sum(
        axis=0
    ) @ np.square(right).sum(axis=1)
    return float(
        np.where(seen, 2 * (1 - scores) ** 2, scores**2).sum()
        + REGULARIZATION * penalty
    )


def hit_rate(
    train_baskets: Baskets, held_out: Mapping[int, str], start: np.ndarray
) -> float:
    user_vecs, product_vecs = fit(train_baskets, start=start)
    index = BruteForceIndex(product_vecs)
    hits = sum(
        product in index.best(user_vecs[user], 3, train_baskets[user])
        for user, product in held_out.items()
    )
    return hits / max(1, len(held_out))


def kmeans_cost(points: np.ndarray, k: int, n_iterations: int = 20) -> float:
    centroids = points[np.random.default_rng(1).choice(len(points), k, replace=False)]
    for _ in range(n_iterations):
        labels = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == c].mean(axis=0) for c in np.unique(labels)]
        )
    return np.square(points[:, None] - centroids).sum(axis=2).min(axis=1).sum()
