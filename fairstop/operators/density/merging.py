"""Per-region construction of the cluster hierarchy."""

from __future__ import annotations

import math

import pandas as pd

NOISE = -1
LINK_ENDPOINTS = ("src", "dst")
STATE_FIELDS = ("size", "level", "stability", "inherited")
OUTCOME_SCHEMA = (
    "site long, cluster long, closed_at double, joined_at double, "
    "label long, size long, level double, stability double, inherited double"
)


class _SiteGroup:
    """A union-find node for `size` points connected at link length `level`. `label` is the id of one of their sites.

    `stability` belongs to the group's current cluster, and `inherited` is the best total stability of the clusters
    it was merged from. One of them is positive once the group has been a cluster over a nonzero range of levels,
    which makes the result independent of the order in which equal-length links are processed.
    """

    __slots__ = ("label", *STATE_FIELDS, "grows_until", "branch", "absorbed_by")

    def __init__(
        self,
        branch: int,
        own: bool,
        label: int,
        size: int,
        level: float,
        stability: float,
        inherited: float,
    ):
        self.label = label
        self.size = size
        self.level = level
        self.stability = stability
        self.inherited = inherited
        self.branch = branch
        self.grows_until = math.inf if own else 0.0
        self.absorbed_by = None

    def root(self) -> _SiteGroup:
        group = self
        while (parent := group.absorbed_by) is not None:
            group.absorbed_by = parent.absorbed_by or parent
            group = group.absorbed_by
        return group

    def age(self, level: float, min_size: int) -> float:
        """Accumulate stability up to `level`, and return the greater of the group's own and inherited stability."""
        if self.size >= min_size:
            self.stability += self.size * (1 / self.level - 1 / level)
        self.level = level
        return max(self.stability, self.inherited)


def merge_region(links: pd.DataFrame, mask: int, min_size: int) -> pd.DataFrame:
    """Apply all merges that can be resolved within one region, in ascending order of link length.

    Return one row per site in the region with its final group, the last `cluster` on its path that was selected
    over its children, the level at which that cluster closed (`closed_at`), and the last level at which the site
    was on the non-cluster side of a merge (`joined_at`).
    """
    links = links.sort_values(["meters", "src", "dst"])
    endpoints = pd.concat(
        links[[endpoint, *(f"{endpoint}_{name}" for name in STATE_FIELDS)]].set_axis(
            ["site", *STATE_FIELDS], axis=1
        )
        for endpoint in LINK_ENDPOINTS
    )
    sites = endpoints.drop_duplicates("site")
    in_region = ((sites["site"] & mask) == links["region"].iloc[0]).tolist()
    groups = [
        _SiteGroup(i, in_region[i], *row)
        for i, row in enumerate(sites.itertuples(index=False, name=None))
    ]
    # Each step connects a branch of the hierarchy to its parent: (branch, parent, cluster, closed_at, joined_at).
    steps, num_branches = [], len(groups)

    for src, dst, level in zip(
        *pd.factorize(endpoints["site"])[0].reshape(2, -1).tolist(),
        links["meters"].tolist(),
    ):
        a, b = groups[src].root(), groups[dst].root()
        if a is b:
            continue
        if level > a.grows_until or level > b.grows_until:
            a.grows_until, b.grows_until = min(a.grows_until, level), min(
                b.grows_until, level
            )
            continue
        best_stability_a = a.age(level, min_size)
        best_stability_b = b.age(level, min_size)
        if best_stability_b > best_stability_a:
            a, b, best_stability_a, best_stability_b = (
                b,
                a,
                best_stability_b,
                best_stability_a,
            )
        if best_stability_b > 0:
            for child in (a, b):
                selected = (
                    (child.label, level)
                    if child.stability >= child.inherited
                    else (NOISE, 0.0)
                )
                steps.append((child.branch, num_branches, *selected, 0.0))
            a.stability, a.inherited, a.branch, num_branches = (
                0.0,
                best_stability_a + best_stability_b,
                num_branches,
                num_branches + 1,
            )
        else:
            if best_stability_a == 0:
                steps.append((a.branch, num_branches, NOISE, 0.0, level))
                a.branch, num_branches = num_branches, num_branches + 1
            steps.append((b.branch, a.branch, NOISE, 0.0, level))
        a.size, a.grows_until, b.absorbed_by = (
            a.size + b.size,
            min(a.grows_until, b.grows_until),
            a,
        )

    outcomes = [(NOISE, 0.0, 0.0)] * num_branches
    for branch, parent, cluster, closed_at, joined_at in reversed(steps):
        parent_outcome = outcomes[parent]
        outcomes[branch] = (
            *(
                (cluster, closed_at)
                if parent_outcome[0] == NOISE
                else parent_outcome[:2]
            ),
            max(joined_at, parent_outcome[2]),
        )
    results = (
        (group.label, outcome, group.root())
        for group, outcome, is_owned in zip(groups, outcomes, in_region)
        if is_owned
    )
    rows = [
        (
            site,
            *outcome,
            root.label,
            root.size,
            root.level,
            root.stability,
            root.inherited,
        )
        for site, outcome, root in results
    ]
    return pd.DataFrame(
        rows,
        columns=["site", "cluster", "closed_at", "joined_at", "label", *STATE_FIELDS],
    )
