"""Location of the test table sets, from TEST_DATA_DIR."""

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """Folder of one table set: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(DATA_ROOT, name)
