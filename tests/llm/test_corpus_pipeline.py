"""What each stage of the corpus pipeline takes away, on the stored documents."""

import re
from collections import defaultdict

from corpus_pipeline import STAGES
from salesrecon.llm.near_duplicates import near_duplicate_classes, numbered
from salesrecon.llm.secret_scan import RULES
from salesrecon.llm.shared import staged
from salesrecon.sources.tables import read_table
from tests.llm.conftest import DOCS


def test_each_stage_does_its_part(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = read_table(spark, folder, "documents")
    # A made-up credential, as the few documents here hold none.
    docs = docs.unionByName(spark.createDataFrame([(10_000, "Log in with token=hunter2hunter2 here.")], DOCS), True)
    texts = [{r.doc_id: r.text for r in docs.collect()}]
    columns = docs.columns
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        texts.append({r.doc_id: r.text for r in docs.collect()})
        assert texts[-1].keys() <= texts[-2].keys()
    first, mild, single, clean, redacted = texts

    toxic = {r.doc_id: r.toxic for r in read_table(spark, folder, "labels").collect()}
    gone = first.keys() - mild.keys()
    assert gone and sum(toxic.get(d, 1) for d in gone) > 0.9 * len(gone)

    left = spark.createDataFrame(list(single.items()), "doc_id long, text string")
    assert len(single) < len(mild) and near_duplicate_classes(numbered(left)).where("not is_first").isEmpty()

    items = [r.text for r in read_table(spark, folder, "benchmark").collect()]
    assert any(i in (t or "") for t in single.values() for i in items)
    assert not any(i in (t or "") for t in clean.values() for i in items)

    assert clean.keys() == redacted.keys() and redacted[10_000] == "Log in with <assign> here."
    for rule in RULES:
        assert not any(len(m.group(rule.group)) >= rule.least for t in redacted.values() for m in re.finditer(rule.pattern, t or ""))

    pieces = defaultdict(list)
    for r in STAGES[-1][1](spark, docs, folder).collect():
        assert len(r.ids) == 4 * r.length
        pieces[r.sequence_id].append((r.offset, r.length, r.doc_id))
    assert {d for own in pieces.values() for _, _, d in own} == redacted.keys()
    for own in pieces.values():
        own.sort()
        assert [o for o, _, _ in own] == [sum(n for _, n, _ in own[:k]) for k in range(len(own))]
        assert sum(n for _, n, _ in own) <= 2048
