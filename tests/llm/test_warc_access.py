"""Page lookups skip unrelated files, and verification reports every corrupt file. Pages and corruption are synthetic."""

from collections import Counter

from tapemill.llm.warc_access import fetch_pages, verify_archive
from tests.llm.corpus import generate_text
from tests.llm.test_warc import HOT, PAGES, write


def fetched(spark, directory, ids) -> Counter:
    requested_df = spark.createDataFrame(
        [(page_id, "clash") for page_id in ids], "page_id long, wanted string"
    )
    return Counter(map(tuple, fetch_pages(requested_df, str(directory)).collect()))


def test_fetch_opens_only_files_containing_requested_pages_or_their_originals(
    spark, tmp_path
):
    manifest = write(spark, PAGES, tmp_path).collect()
    original_id, *_, revisit_id = (page_id for page_id, _, html in PAGES if html == HOT)
    ids = [70, revisit_id, revisit_id, 10_000]
    pruned_files = [
        row
        for row in manifest
        if not any(
            row.first_page_id <= n <= row.last_page_id for n in [*ids, original_id]
        )
    ]
    assert len(pruned_files) == len(manifest) - 3 > 0
    for row in pruned_files:
        (tmp_path / row.file_name).write_bytes(b"junk")
    assert fetched(spark, tmp_path, ids) == Counter(
        page for page in PAGES if page[0] in ids
    )


def test_fetch_handles_ids_spanning_shards_and_originals_with_null_ids(spark, tmp_path):
    rows = [
        *PAGES,
        *(
            (50, f"https://example.org/v{n}", generate_text(500 + n, 80))
            for n in range(150)
        ),
    ]
    rows += [(None, "u", HOT), (2**63 - 1, "v", ""), (2**63 - 1, "v", "")]
    manifest = (
        write(spark, rows, tmp_path)
        .filter("50 BETWEEN first_page_id AND last_page_id")
        .collect()
    )
    assert len({row.file_name.split("-")[1] for row in manifest}) > 1
    ids = [50, 2**63 - 1, *range(100, 180, 7)]
    assert fetched(spark, tmp_path, ids) == Counter(
        page for page in rows if page[0] in ids
    )


def test_verify_reports_every_missing_or_corrupt_file(spark, tmp_path):
    names = [row.file_name for row in write(spark, PAGES, tmp_path).collect()]
    missing_file, truncated_file, reversed_file = (
        tmp_path / name for name in names[:3]
    )
    missing_file.unlink()
    truncated_file.write_bytes(truncated_file.read_bytes()[:-1])
    reversed_file.write_bytes(reversed_file.read_bytes()[::-1])
    statuses = {
        row.file_name: row.status
        for row in verify_archive(spark, str(tmp_path)).collect()
    }
    assert statuses == dict.fromkeys(names, "intact") | dict(
        zip(names, ["missing", "wrong_size", "wrong_digest"])
    )


def test_empty_archive_has_no_pages_or_files(spark, tmp_path):
    write(spark, [], tmp_path)
    assert not fetched(spark, tmp_path, [1, None])
    assert verify_archive(spark, str(tmp_path)).collect() == []
