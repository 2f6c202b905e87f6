"""Tests for versioned publishing, scratch storage and line archives."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallygrove.errors import SetupError
from tallygrove.jobs import loading
from tallygrove.schemas import CONTACT_FIELDS, INSTITUTIONS
from tallygrove.sources.filesystem import ManagedFolder
from tallygrove.sources.scratch import ScratchFolder, get_scratch_root
from tallygrove.sources.tables import fingerprint, read_parquet
from tallygrove.sources.versions import VersionedFolder, publish_table, read_published
from tests.datasets import make_contact, format_contact_line, write_text
from tests.support import assert_rows


def test_load_replaces_previous_table(spark, tmp_path):
    output_path = str(tmp_path / "institutions")
    loading.load_institutions(
        spark, write_text(tmp_path / "old.csv", ["1;1;Alfa;01"]), output_path
    )
    loading.load_institutions(
        spark,
        write_text(tmp_path / "new.csv", ['2;x;"Beta; Filial"', " "]),
        output_path,
    )
    assert_rows(read_published(spark, output_path), [(2, None, "Beta; Filial", None)])
    assert_rows(
        read_parquet(spark, output_path, INSTITUTIONS),
        read_published(spark, output_path),
    )


def test_load_skips_each_file_header_and_ignores_its_column_names(spark, tmp_path):
    for age, header in enumerate(
        [";".join(reversed(CONTACT_FIELDS.names)), "whatever"]
    ):
        write_text(
            tmp_path / "in" / f"{age}.csv",
            [header, format_contact_line(make_contact(0, age=age)) + "\r"],
        )
    contacts_df = loading.load_contacts(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert "duration" not in contacts_df.columns
    assert_rows(contacts_df.select("age", "y"), [(0.0, "no"), (1.0, "no")])


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="disk on fire"):
        publish_table(
            spark.range(5).filter(F.raise_error("disk on fire").isNull()), str(tmp_path)
        )
    assert read_published(spark, str(tmp_path)).count() == 3

    publish_table(spark.range(4), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 4
    assert VersionedFolder(spark, str(tmp_path)).stale() == [
        f"{tmp_path}/v000001",
        f"{tmp_path}/v000002",
    ]


def test_version_without_commit_marker_is_treated_as_unpublished(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "v000001" / "table"))
    with pytest.raises(SetupError, match="nothing has been published"):
        read_parquet(spark, str(tmp_path), INSTITUTIONS)


def test_publish_fails_after_concurrent_commit(spark, tmp_path):
    with pytest.raises(SetupError, match="in the meantime"), VersionedFolder(
        spark, str(tmp_path)
    ).publish():
        publish_table(spark.range(2), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 2


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path):
    publish_table(spark.range(1), str(tmp_path))
    folder = VersionedFolder(spark, str(tmp_path), keep=2)
    for step in range(4):
        with folder.publish(step=step):
            pass
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v000001",
        "v000004",
        "v000005",
    ]
    assert folder.require().notes == {"step": 3}


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_scratch_folder_is_created_in_checkpoint_dir_and_deleted_on_exit(spark):
    with ScratchFolder(spark) as scratch:
        assert scratch.materialize(spark.range(5), "numbers").count() == 5
        scratch_dir = Path(scratch.path("more")).parent
        assert scratch_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert any(scratch_dir.iterdir())
    assert not scratch_dir.exists()
    assert scratch_dir.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    write_text(tmp_path / "a.csv", ["one"])
    fingerprints = [
        fingerprint(spark, str(tmp_path)),
        fingerprint(spark, str(tmp_path)),
    ]
    write_text(tmp_path / "a.csv", ["one", "two"])
    fingerprints.append(fingerprint(spark, str(tmp_path)))
    write_text(tmp_path / "b.csv", ["three"])
    fingerprints.append(fingerprint(spark, str(tmp_path)))
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == 3
