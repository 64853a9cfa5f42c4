from ordermill.llm.id_filter import SLOTS, parted


def test_no_listed_row_is_lost_and_few_others_pass(spark):
    rows = spark.range(-20000, 20000).selectExpr("id", "cast(id as string) as text")
    ids = spark.range(-20000, 20000, 7).union(spark.range(0, 70, 7))
    listed, others = (part.collect() for part in parted(rows, ids, "id"))
    wanted = {r.id for r in ids.collect()}
    assert sorted(r.id for r in [*listed, *others]) == list(range(-20000, 20000))
    assert wanted <= {r.id for r in listed}
    assert len(listed) - len(wanted) <= 1.1 * 40000 / SLOTS
    assert all(r.text == str(r.id) for r in listed)


def test_an_empty_list_lets_nothing_through(spark):
    listed, others = parted(spark.range(5), spark.range(0), "id")
    assert (listed.count(), others.count()) == (0, 5)


def test_rows_are_parted_without_python_workers(spark, capsys):
    """A task that parts texts and then works on them in Python needs one worker process, not two."""
    for part in parted(spark.range(5), spark.range(3), "id"):
        part.explain()
    plans = capsys.readouterr().out
    assert "BroadcastHashJoin" in plans
    assert "MapInArrow" not in plans


def test_rows_without_id_are_parted_like_others(spark):
    rows = spark.createDataFrame([(None, "a"), (1, "b"), (1, "c")], "id long, text string")
    listed, others = parted(rows, spark.createDataFrame([(1,)], "id long"), "id")
    assert sorted(r.text for r in listed.collect()) == ["b", "c"]
    assert [r.text for r in others.collect()] == ["a"]
