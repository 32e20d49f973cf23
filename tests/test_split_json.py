"""Large JSON documents read in splits, against a parser that reads them whole."""

import json
import random

import pytest

from strata.sources.split_json import read_json_list

ITEM = "struct<id: bigint, name: string, parts: array<struct<n: string>>>"
# Made-up texts full of characters that mean something in JSON.
TEXTS = ['say "hi"', "back\\slash\\", "}{][", '\\"}', "line\nbreak\ttab", "ünï 漢字 🙂", "", " , null, ", None, '}"', "x" * 300]


def documents():
    rng = random.Random(5)
    items = [None if rng.random() < 0.2 else {
        "id": i, "name": rng.choice(TEXTS), "parts": rng.choice([None, [], [{"n": rng.choice(TEXTS)}, None, {}]])} for i in range(60)]
    swapped = [i and {"parts": i["parts"], "name": i["name"], "id": i["id"]} for i in items]
    yield json.dumps({"items": items}), items
    yield json.dumps({"items": swapped}, indent=3, ensure_ascii=False) + "\n", items
    yield json.dumps({"items": items}, separators=(",", ":"), ensure_ascii=False), items
    for few in ([], [None], [None, None], [{"id": 1}], [None, {"id": 1}, None]):
        yield json.dumps({"items": few}, indent=rng.choice([None, 1])), few


@pytest.mark.parametrize("split_bytes", [40, 301, 1 << 20])
def test_splits_equal_the_whole_document(spark, tmp_path, split_bytes):
    wanted = {}
    for i, (text, items) in enumerate(documents()):
        (tmp_path / f"{i}.json").write_text(text, encoding="utf-8")
        wanted[f"{i}.json"] = [item and {"id": item["id"], "name": item.get("name"), "parts": item.get("parts") and [
            p if p is None else {"n": p.get("n")} for p in item["parts"]] or item.get("parts")} for item in items]
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        rows = read_json_list(spark, str(tmp_path), "items", ITEM).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    found = {name: [] for name in wanted}
    for row in sorted(rows, key=lambda r: r.position):
        items = found[row.file_path.rsplit("/", 1)[1]]
        items.append(row.element and row.element.asDict(recursive=True))
        assert row.position == len(items)
    assert found == wanted


@pytest.mark.parametrize("text", ['{"other": [{"id": 1}]}', '{"items": [{"id": 1}], "more": 1}', '{"meta": {"a": {}}, "items": []}',
                                  '{"items": [{"id": 1}', '{"items": [{"id": 1} {"id": 2}]}'])
def test_other_documents_fail(spark, tmp_path, text):
    (tmp_path / "d.json").write_text(text)
    with pytest.raises(Exception, match="(?i)single list|malformed"):
        read_json_list(spark, str(tmp_path), "items", ITEM).collect()
