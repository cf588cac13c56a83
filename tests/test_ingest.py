"""Raw line ingest: field counts, dropped lines and the parse audit."""

from adlytics.sources.log_text import parse_failures, rejected_lines, typed_log


def _line(fields):
    return ",".join(fields)


def test_field_count_rules(spark):
    base = [""] * 85
    base[8] = "1"
    lines = [
        _line(base[:84]),
        _line(base),
        _line(base + ["extra"]),
        "," * 84,
        "",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    typed = typed_log(df).collect()
    assert len(typed) == 2 and all(r.requestmode == 1 for r in typed)
    rej = {(r.value, r.field_count) for r in rejected_lines(df).collect()}
    assert rej == {(lines[0], 84), ("," * 84, 85), ("", 1)}


def test_bad_numbers_become_zero_and_are_audited(spark):
    f = ["x"] * 85
    f[1], f[2], f[9], f[10], f[41] = " 12", "+5", "nan", "1.5d", "-"
    f[3] = "１２"
    df = spark.createDataFrame([(",".join(f),)], "value string")
    row = typed_log(df).first()
    assert (row.advertisersid, row.adorderid, row.adcreativeid) == (0, 5, 12)
    assert (row.adprice, row.adppprice, row.winprice) == (0.0, 1.5, 0.0)
    audit = {r.column: r.bad_fields for r in parse_failures(df).collect()}
    assert len(audit) == 37
    assert audit["advertisersid"] == 1 and audit["adorderid"] == 0 and audit["adcreativeid"] == 0
    assert audit["adprice"] == 1 and audit["adppprice"] == 0 and audit["winprice"] == 1


def test_a_line_of_commas_alone(spark):
    audits = [parse_failures(spark.createDataFrame([("," * n,)], "value string")) for n in (85, 86)]
    assert [{r.column for r in a.where("bad_fields > 0").collect()} for a in audits] == [{"mediatype"}, set()]


def test_end_to_end_report_equals_report_over_ingested_rows(spark, data_root):
    from adlytics.plans import ingest
    from adlytics.plans.reports import location_report_of
    from tablerows import assert_same_rows, data_dir

    for folder in ("odd", "sf0.01"):
        d = data_dir(data_root, folder)
        got = ingest.raw_to_location_report(spark, d).collect()
        want = location_report_of(ingest.ingest_log_text(spark, d)).collect()
        assert_same_rows(got, want)


def test_text_files_round_trip(spark, tmp_path):
    from adlytics.sources.app_dict import parse_app_dict, read_app_dict_text
    from adlytics.sources.log_text import read_log_text

    f = [""] * 85
    f[8], f[24], f[25] = "2", "P", "C"
    logfile = tmp_path / "log.txt"
    logfile.write_text("\n".join([",".join(f), ",".join(f[:84]), '"quoted,' + ",".join(f[1:])]) + "\n", encoding="utf-8")
    typed = typed_log(read_log_text(spark, str(logfile))).collect()
    assert len(typed) == 2 and typed[1].sessionid == '"quoted'
    # Invented dictionary lines: a header, a short line, one id on two lines.
    dictfile = tmp_path / "apps.txt"
    dictfile.write_text(
        "no\tname\tkind\tver\tappid\turl\n1\tOld\tg\tv1\tA1\tu\n2\tShort\tg\tv1\tA2\t\n3\tNew\tg\tv2\tA1\tu\n",
        encoding="utf-8",
    )
    lines = read_app_dict_text(spark, str(dictfile))
    strict = {r.appid: r.appname for r in parse_app_dict(lines, strict=True).collect()}
    lenient = {r.appid: r.appname for r in parse_app_dict(lines, strict=False).collect()}
    assert strict == {"appid": "name", "A1": "New"}
    assert lenient == {"appid": "name", "A1": "New", "A2": "Short"}
