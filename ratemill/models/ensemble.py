"""Tree ensembles and their JSON serialization.

A model is `{"base_score": number, "trees": [node, ...]}`. Every node has a `nodeid` and an optional
`cover`, the number of training rows that reached it. A leaf stores its value in `leaf`. A split has
a feature name in `split`, a `split_condition`, two `children`, and the id of the child to follow
when the feature is below the threshold (`yes`), at or above it (`no`) or null (`missing`).
"""

import json
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

from ratemill.errors import ModelError
from ratemill.schemas import FEATURES


@dataclass(frozen=True)
class Leaf:
    nodeid: int
    cover: float | None
    value: float


@dataclass(frozen=True)
class Split:
    nodeid: int
    cover: float | None
    feature: str
    condition: float
    yes: "Node"
    no: "Node"
    missing_goes_yes: bool


Node = Leaf | Split
PathStep = tuple[Split, bool]


@dataclass(frozen=True)
class Ensemble:
    """An additive tree model that predicts `base_score` plus one leaf value from each tree."""

    base_score: float
    trees: tuple[Node, ...]

    @classmethod
    def from_json(cls, text: str) -> "Ensemble":
        """Parse and validate a model, raising `ModelError` with the reason if it is invalid."""
        try:
            document = json.loads(text, parse_constant=_reject_json_constant)
            trees = tuple(
                _parse_node(root, set())
                for root in _require_field(document, "trees", list)
            )
        except (ValueError, RecursionError) as exc:
            raise ModelError(f"not complete JSON: {exc}") from exc
        return cls(_require_number(document, "base_score"), trees)

    def to_json(self) -> str:
        return json.dumps(
            {
                "base_score": self.base_score,
                "trees": [*map(_serialize_node, self.trees)],
            }
        )

    def paths(self) -> Iterator[tuple[int, Leaf, tuple[PathStep, ...]]]:
        """Yield (tree index, leaf, decision path) for every leaf.

        A leaf's position in this sequence is its leaf index throughout the library.
        """
        for tree_index, root in enumerate(self.trees):
            stack = [(root, ())]
            while stack:
                node, path = stack.pop()
                if isinstance(node, Leaf):
                    yield tree_index, node, path
                else:
                    stack.append((node.no, (*path, (node, False))))
                    stack.append((node.yes, (*path, (node, True))))

    def with_leaf_values(self, values: Iterable[float]) -> "Ensemble":
        """Return a copy with the same splits and new leaf values, given in leaf index order."""
        value_iter = iter(values)

        def replace_leaves(node: Node) -> Node:
            if isinstance(node, Leaf):
                return replace(node, value=float(next(value_iter)))
            return replace(
                node, yes=replace_leaves(node.yes), no=replace_leaves(node.no)
            )

        return replace(self, trees=tuple(map(replace_leaves, self.trees)))


def _parse_node(node: object, seen_ids: set[int]) -> Node:
    nodeid = _require_field(node, "nodeid", int)
    if nodeid in seen_ids:
        raise ModelError(f"nodeid {nodeid} occurs twice in one tree")
    seen_ids.add(nodeid)
    cover = None if node.get("cover") is None else _require_number(node, "cover")
    if "leaf" in node:
        return Leaf(nodeid, cover, _require_number(node, "leaf"))

    feature = _require_field(node, "split", str)
    if feature not in FEATURES:
        raise ModelError(f"splits on the unknown feature {feature!r}")
    children = [
        _parse_node(child, seen_ids) for child in _require_field(node, "children", list)
    ]
    by_id = {child.nodeid: child for child in children}
    yes, no, missing = (
        _require_field(node, branch, int) for branch in ("yes", "no", "missing")
    )
    if len(children) != 2 or by_id.keys() != {yes, no} or missing not in by_id:
        raise ModelError(f"the branches of node {nodeid} do not name its two children")
    condition = _require_number(node, "split_condition")
    return Split(
        nodeid, cover, feature, condition, by_id[yes], by_id[no], missing == yes
    )


def _serialize_node(node: Node) -> dict:
    common_fields = {"nodeid": node.nodeid} | (
        {} if node.cover is None else {"cover": node.cover}
    )
    if isinstance(node, Leaf):
        return common_fields | {"leaf": node.value}
    return common_fields | {
        "split": node.feature,
        "split_condition": node.condition,
        "yes": node.yes.nodeid,
        "no": node.no.nodeid,
        "missing": (node.yes if node.missing_goes_yes else node.no).nodeid,
        "children": [_serialize_node(node.yes), _serialize_node(node.no)],
    }


def _require_field(obj: object, name: str, *allowed_types: type):
    if not isinstance(obj, dict) or type(obj.get(name)) not in allowed_types:
        raise ModelError(f"{name!r} is absent or has the wrong type")
    return obj[name]


def _require_number(obj: object, name: str) -> float:
    value = _require_field(obj, name, float, int)
    if abs(value) > sys.float_info.max:
        raise ModelError(f"{name!r} is not finite")
    return value


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON number")
