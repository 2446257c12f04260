import gzip
import hashlib

from oplens.llm import warc
from oplens.llm.files import located

LONG = b"<html>" + b"x" * 200
PAGES = [(5, "http://a/1", LONG), (3, "http://a/2\r\nWARC-Type: evil", LONG), (9, None, LONG), (4, "http://b", b"short"),
         (6, "http://b", b"short"), (7, "http://c", None), (8, "http://c", b""), (1, "http://d", b"\r\n\r\nWARC/1.1" * 40000),
         (2, "http://e", b"y" * 99), (10, "http://e", b"y" * 99), (11, "http://f", b"z" * 100), (12, "http://f", b"z" * 100)]


def written(spark, path, rows=PAGES):
    warc.write(spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, payload binary, digest string"), path)
    return path


def test_round_trip(spark, work_dir):
    got = {r.page_id: r for r in warc.page_records(warc.read(spark, written(spark, work_dir))).collect()}
    assert len(got) == len(PAGES)
    for page_id, _, payload in PAGES:
        payload = payload or b""
        first = min(i for i, _, p in PAGES if (p or b"") == payload)
        again = len(payload) >= 100 and first != page_id
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", first) if again else ("response", None))


def test_header_predicates_are_pushed_down(spark, work_dir):
    records = warc.read(spark, written(spark, work_dir))
    one = records.where("record_type = 'revisit' AND target_uri IN ('http://a/1', 'http://f')")
    assert {r.record_id for r in one.collect()} == {"<urn:page:5>", "<urn:page:12>"}
    reader = warc.WarcReader({"path": work_dir})
    assert not list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit")])) and reader.wanted
    assert all(r.payload is None for r in warc.read(spark, work_dir, payloads="false").collect())


def test_unwanted_payloads_are_not_unpacked(spark, work_dir, tmp_path):
    written(spark, work_dir, [(1, "http://a", b"".join(hashlib.sha256(b"%d" % i).digest() for i in range(9000)))])
    store, name = located(work_dir)
    path = next(i.path for i in store.get_file_info(warc.fs.FileSelector(name)) if i.path.endswith(".gz"))
    raw = store.open_input_file(path).read()
    assert gzip.decompress(raw).startswith(b"WARC/1.1\r\nWARC-Type: response")
    broken = tmp_path / "broken.warc.gz"
    broken.write_bytes(raw[:20000] + b"\0" * 9000 + raw[29000:])  # damaged payload, made up for the test
    assert [r[1] for r in warc.read_records(str(broken), payloads=False)] == ["response"]


def test_files_without_member_lengths(tmp_path):
    record = b"WARC/1.1\r\nWARC-Type: %s\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    path = tmp_path / "plain.warc.gz"
    path.write_bytes(b"".join(gzip.compress(record % kind) for kind in (b"response", b"request", b"response")))
    assert [r[-1] for r in warc.read_records(str(path), {"record_type": {"response"}})] == [b"body", b"body"]


def test_empty_table(spark, work_dir):
    assert warc.read(spark, written(spark, work_dir, [])).count() == 0
