"""The library stands alone and keeps Python out of the row path."""

import ast
import os

import landfall

ROOT = os.path.dirname(landfall.__file__)


def _modules():
    for folder, _, files in os.walk(ROOT):
        for f in files:
            if f.endswith(".py"):
                path = os.path.join(folder, f)
                yield path, ast.parse(open(path, encoding="utf-8").read())


def test_no_row_at_a_time_python_udfs():
    for path, tree in _modules():
        for node in ast.walk(tree):
            if isinstance(node, ast.Attribute) and node.attr in ("udf", "mapPartitions", "rdd"):
                raise AssertionError(f"{path}: uses {node.attr}")
