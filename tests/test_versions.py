"""Test versioned folders with a long history of published versions."""

from __future__ import annotations

from pathlib import Path

import pytest

from spendlens.sources import filesystem, versions
from spendlens.sources.versions import CHANGES, VersionedFolder


def publish(folder: VersionedFolder, tag: str) -> None:
    with folder.publishing(CHANGES, tag):
        pass


def make_versioned_folder(
    spark, path: Path, num_versions: int, kind_overrides: dict[int, str]
) -> VersionedFolder:
    """Create a folder with ``num_versions`` commit markers, of kind ``CHANGES`` unless set in ``kind_overrides``."""
    for version_number in range(1, num_versions + 1):
        marker = path / versions._marker_path(
            f"{version_number:010d}-{kind_overrides.get(version_number, CHANGES)}-{'0' * 12}-batch{version_number}"
        )
        marker.parent.mkdir(parents=True, exist_ok=True)
        marker.touch()
    return VersionedFolder(spark, path)


def test_batch_lists_only_a_few_marker_pages_of_long_history(
    spark, tmp_path, monkeypatch
):
    folder = make_versioned_folder(
        spark, tmp_path, 10_002, {150: "full", 9_998: "merged151"}
    )
    listed_names = []
    original_list_names = filesystem.list_names

    def list_names_spy(*args):
        listed_names.extend(names := original_list_names(*args))
        return names

    monkeypatch.setattr(filesystem, "list_names", list_names_spy)
    assert not folder.has("next")
    publish(folder, "next")
    assert [layer.number for layer in folder.layers()] == [150, *range(9_998, 10_004)]
    assert len(set(listed_names)) < 500


def test_version_listing_spans_pages_and_skips_empty_page_from_interrupted_write(
    spark, tmp_path
):
    folder = make_versioned_folder(spark, tmp_path, 199, {102: "full"})
    (tmp_path / versions.MARKERS / "00000002xx").mkdir()
    assert folder.current().number == 199
    publish(folder, "next")
    assert [version.number for version in folder.versions()] == list(range(1, 201))
    assert [layer.number for layer in folder.layers(as_of=101)] == list(range(1, 102))

    for stale_path in folder.stale_paths():
        Path(stale_path).unlink()
    assert folder.versions() == folder.layers() and len(folder.layers()) == 99
    with pytest.raises(ValueError, match="no longer kept"):
        folder.layers(as_of=101)


def test_tag_lookup_finds_tags_outside_recent_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "RECENT_VERSIONS", 2)
    folder = VersionedFolder(spark, tmp_path)
    tags = ["a", "a", "..", "b", "c", "d"]
    for tag in tags:
        publish(folder, tag)
    assert all(map(folder.has, tags)) and not folder.has("e") and not folder.has(".")
