"""Hints of nested and unusual plan documents; all plans are made up for the tests."""

import datetime as dt

from fleetscope.functions import rules
from fleetscope.operators import errorlog, workload
from fleetscope.schemas import TABLES


def hint(table, *columns, usage="EQUALITY"):
    inside = "".join(f'<Column Name="{c}" ColumnId="1"/>' for c in columns)
    return (f'<MissingIndex Database="[d]" Schema="[dbo]" Table="[{table}]">'
            f'<ColumnGroup Usage="{usage}">{inside}</ColumnGroup></MissingIndex>')


def group(impact, *hints):
    return f'<MissingIndexes><MissingIndexGroup Impact="{impact}">{"".join(hints)}</MissingIndexGroup></MissingIndexes>'


def suggestions(spark, document):
    plans = spark.createDataFrame([("s", "p", document)], TABLES["query_plans"])
    t = dt.datetime(2027, 1, 1)
    stats = spark.createDataFrame([("s", "q", "p", 0, -1, 2, 0, 3, 0, 4, 5, t)] * 2, TABLES["query_stats"])
    return sorted((r.statement_id, r.hint_no, r.code, r.impact, r.table_name, r.equality_columns, r.execution_count)
                  for r in workload.plan_suggestions(plans, stats).collect())


def test_statements_inside_statements_keep_their_hints(spark):
    inner = f'<StmtSimple StatementText="inner"><QueryPlan>{group(20, hint("b", "y"))}</QueryPlan></StmtSimple>'
    outer = (f'<StmtSimple StatementText="outer"><QueryPlan>{group(10, hint("a", "x", "w"), hint("a2", "v"))}</QueryPlan>'
             f'<Then><Statements>{inner}<StmtSimple StatementText="empty"/></Statements></Then>'
             f'<QueryPlan>{group(15, hint("c", "z"))}</QueryPlan></StmtSimple>')
    last = f'<StmtSimple StatementText="last"><QueryPlan>{group(30, hint("e", "u"))}</QueryPlan></StmtSimple>'
    assert suggestions(spark, f"<ShowPlanXML><Statements>{outer}{last}</Statements></ShowPlanXML>") == [
        (1, 1, "outer", 10.0, "[a]", "w, x", 2), (1, 2, "outer", 10.0, "[a2]", "v", 2), (1, 3, "outer", 15.0, "[c]", "z", 2),
        (2, 1, "inner", 20.0, "[b]", "y", 2), (4, 1, "last", 30.0, "[e]", "u", 2)]


def test_signs_inside_statement_texts_end_no_tag(spark):
    first = "<StmtSimple StatementText=\"SELECT 'it''s' WHERE a > 1 /> &lt;b&gt; &amp;\"><QueryPlan/></StmtSimple>"
    second = f"<StmtSimple  Id='2'\n StatementText='x > \"y\"'><QueryPlan>{group(5.5, hint('t', 'k'))}</QueryPlan></StmtSimple>"
    hidden = f"<!-- <StmtSimple StatementText='old'>{group(1, hint('no', 'no'))} -->"
    assert suggestions(spark, f"<ShowPlanXML>{first}{hidden}{second}{group(9, hint('stray', 's'))}</ShowPlanXML>") == [
        (2, 1, 'x > "y"', 5.5, "[t]", "k", 2)]


def test_long_statement_texts(spark):
    text = "SELECT '" + "a" * 300_000 + "' " + "&#10;&gt;" * 5_000
    document = f'<A><StmtSimple StatementText="{text}"><QueryPlan>{group(5, hint("t", "k"))}</QueryPlan></StmtSimple></A>'
    assert [r[:2] + r[3:5] for r in suggestions(spark, document)] == [(1, 1, 5.0, "[t]")]


def test_trailing_blanks_save_no_noise_line(spark):
    t = dt.datetime(2027, 1, 1)
    plain = [p.replace("%", "").replace("[", "").replace("]", "") for p in rules.NOISE_LIKE_PATTERNS if not p.endswith("%")]
    texts = [*plain, *rules.NOISE_EXACT_TEXTS]
    log = spark.createDataFrame([("s", 0, k, t, "spid5", text.rstrip() + "  ") for k, text in enumerate(texts)] +
                                [("s", 0, 999, t, "spid5", "Something else.  ")], TABLES["error_log"])
    assert plain and [r.line_no for r in errorlog.errorlog_denoise(log, dt.datetime(2027, 1, 2)).collect()] == [999]
