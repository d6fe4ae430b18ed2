"""An ordered set backed by an AVL tree (Adelson-Velsky and Landis, 1962)."""

from __future__ import annotations

from typing import NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: tuple
    right: _Node | None
    height: int


class SearchTree:
    """An ordered set of distinct keys with O(log n) insertion and removal."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: tuple) -> None:
        self._root = _added(self._root, key)

    def take_ceiling(self, lower_bound: tuple) -> tuple | None:
        """Remove and return the smallest key that is at least ``lower_bound``, or ``None`` if there is none."""
        ceiling, self._root = _remove_ceiling(self._root, lower_bound)
        return ceiling


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: tuple, right: _Node | None) -> _Node:
    return _Node(left, key, right, max(_height(left), _height(right)) + 1)


def _join_balanced(left: _Node | None, key: tuple, right: _Node | None) -> _Node:
    """Join subtrees whose heights differ by at most two, rebalancing with a single or double rotation if needed."""
    if _height(left) > _height(right) + 1:
        inner = left.right
        if _height(inner) <= _height(left.left):
            return _make_node(left.left, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(left.left, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner = right.left
        if _height(inner) <= _height(right.right):
            return _make_node(_make_node(left, key, inner), right.key, right.right)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, right.right),
        )
    return _make_node(left, key, right)


def _added(node: _Node | None, key: tuple) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _join_balanced(_added(node.left, key), node.key, node.right)
    return _join_balanced(node.left, node.key, _added(node.right, key))


def _remove_ceiling(
    node: _Node | None, lower_bound: tuple
) -> tuple[tuple | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        ceiling, right = _remove_ceiling(node.right, lower_bound)
        return ceiling, _join_balanced(node.left, node.key, right)
    ceiling, left = _remove_ceiling(node.left, lower_bound)
    if ceiling is not None:
        return ceiling, _join_balanced(left, node.key, node.right)
    successor, right = _remove_ceiling(node.right, lower_bound)
    return node.key, (
        left if successor is None else _join_balanced(left, successor, right)
    )
