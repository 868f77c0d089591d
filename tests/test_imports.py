"""The library stands alone: importing every module pulls in no harness code."""

from __future__ import annotations

import os
import subprocess
import sys

_CHECK = """
import importlib, pkgutil, sys
import tablewright
names = [m.name for m in pkgutil.walk_packages(tablewright.__path__, "tablewright.")]
for name in names:
    importlib.import_module(name)
assert len(names) > 10, names
assert not any(m == "_checks" or m.startswith("_checks.") for m in sys.modules)
assert "__spark_entry__" not in sys.modules
"""


def test_every_module_imports_on_its_own():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    # A fresh interpreter, so modules imported by other tests do not count.
    done = subprocess.run([sys.executable, "-c", _CHECK], cwd=root, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
