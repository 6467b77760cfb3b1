"""Where the tests find their tables."""

import os
from pathlib import Path


def data_root() -> Path:
    """The folder that holds one folder of tables per size."""
    return Path(os.environ["TEST_DATA_DIR"])
