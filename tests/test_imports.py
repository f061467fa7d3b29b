"""Every module imports before any Spark session exists (no columns built at import time)."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_modules_import_without_a_session():
    code = (
        "import importlib, pkgutil, yieldlake\n"
        "for m in pkgutil.walk_packages(yieldlake.__path__, 'yieldlake.'):\n"
        "    importlib.import_module(m.name)\n"
    )
    done = subprocess.run([sys.executable, "-c", code], cwd=REPO, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
