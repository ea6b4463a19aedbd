"""Locating the table folders under TEST_DATA_DIR."""

import os

import pytest


def table_folder(data_dir: str, name: str) -> str:
    """``data_dir/name``; the calling test is skipped when that folder is not there."""
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables under {data_dir}")
    return folder
