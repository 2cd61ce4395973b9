"""Publishing is atomic: readers see all twelve tables from either the old or the new release."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from paylens.cli import main
from paylens.plans.publish import publish
from paylens.sources import files
from paylens.sources.releases import Releases
from tests.builders import make_valid_quarter_files, write_tree


def _simulate_crash(*args):
    raise RuntimeError("stopped")


def _simulate_partial_write(spark, path, text):
    Path(path).write_text(text[: len(text) // 2])
    _simulate_crash()


def test_rollback_reverts_one_release_at_a_time(spark, tmp_path):
    releases = Releases(spark, tmp_path / "a [target]")
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        releases.open()
    first, second, rolled_back, latest = (releases.new_folder() for _ in range(4))
    for folder in (first, second, rolled_back):
        releases.make_current(folder)
    releases.roll_back()
    releases.make_current(latest)

    assert list(releases.history()) == [latest, second, first]
    assert [releases.roll_back(), releases.roll_back()] == [second, first]
    with pytest.raises(LookupError, match="no earlier release"):
        releases.roll_back()
    assert releases.open() == first


def test_release_is_readable_during_concurrent_switches(spark, tmp_path):
    releases = Releases(spark, tmp_path)
    folders = [releases.new_folder() for _ in range(20)]
    seen_indices = []
    releases.make_current(folders[0])
    with ThreadPoolExecutor(1) as pool:
        futures = [pool.submit(releases.make_current, folder) for folder in folders[1:]]
        while not futures[-1].done():
            seen_indices.append(folders.index(releases.open()))
    assert seen_indices == sorted(seen_indices) and releases.open() == folders[-1]


def test_pointer_file_is_never_overwritten(spark, tmp_path):
    files.create_file_atomically(spark, str(tmp_path / "pointer"), "first")
    with pytest.raises(FileExistsError):
        files.create_file_atomically(spark, str(tmp_path / "pointer"), "second")
    assert (tmp_path / "pointer").read_text() == "first"


@pytest.mark.parametrize(
    "place", ["..", ".", "map_user.parquet", "map_user.parquet/inside"]
)
def test_publish_rejects_target_overlapping_source_table(spark, odd, place):
    with pytest.raises(ValueError, match="must differ"):
        publish(spark, odd, f"{odd}/{place}")


def test_gated_release_is_published_atomically_with_report(spark, tmp_path, capsys):
    def run_gated_publish(state):
        tree = write_tree(tmp_path / state, make_valid_quarter_files(state))
        return main(["publish", "--gated", f"--tree={tree}", f"--target={target}"])

    target = tmp_path / "target"
    assert (run_gated_publish("goa"), run_gated_publish("unknown")) == (0, 1)

    assert main(["validate", f"--warehouse={target}"]) == 0
    assert "Goa" in Path(Releases(spark, target).open(), "report/report.md").read_text()
    capsys.readouterr()
    main(["releases", f"--target={target}"])
    assert capsys.readouterr().out.split()[::2] == ["current", "unused"]
