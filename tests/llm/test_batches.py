import pytest

from cognilake.llm.credentials import find_secrets
from cognilake.llm.personal import find_personal_data


@pytest.mark.parametrize("find, name", [(find_secrets, "secrets"), (find_personal_data, "personal")])
def test_result_replaces_a_column_of_its_name(spark, find, name):
    # The address and the password are made up for this test.
    rows = [(1, "mail ann@example.org password=abcdefgh12345", "old"), (2, None, None)]
    found = find(spark.createDataFrame(rows, f"doc_id long, text string, {name.upper()} string"))
    assert found.columns == ["doc_id", "text", name]
    assert {r.doc_id: len(r[name].patterns) for r in found.collect()} == {1: 1, 2: 0}


def test_the_text_column_itself_can_be_replaced(spark):
    found = find_secrets(spark.createDataFrame([(1, "nothing here")], "doc_id long, text string"), name="text")
    assert found.columns == ["doc_id", "text"] and found.first().text.patterns == []
