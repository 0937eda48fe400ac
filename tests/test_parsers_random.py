"""The export parsers against plain-Python versions of the same rules, on
randomly generated lines (made up for the tests, including malformed ones)."""

import csv
import decimal
import io
import random
import re

from carrel.sources import exports as X

D = decimal.Decimal


def _amount_fields(rng, scale):
    """One amount as the export writes it, sometimes broken."""
    kind = rng.random()
    whole = str(rng.randint(0, 99999))
    frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(1, scale)))
    if kind < 0.1:
        return ["", frac]                      # below one: ",79"
    if kind < 0.2:
        return ["-" + whole, frac]             # negative
    if kind < 0.25:
        return ["-", frac]                     # negative below one: "-,83"
    if kind < 0.3:
        return [whole]                         # whole amount, no fraction field
    if kind < 0.33:
        return ["n/a", frac]                   # unreadable
    if kind < 0.36:
        return [whole, frac + "9" * (scale + 1)]  # fraction longer than the column
    return [whole, frac]


def _python_decimal_comma(fields, spec):
    """The acceptance rule written out in Python: (ids, amounts) or None."""
    if len(fields) != spec.width:
        return None
    ids = []
    for f in fields[:len(spec.ids)]:
        if not re.fullmatch(r"[+-]?[0-9]+", f):
            return None
        ids.append(int(f))
    amounts = []
    for j, (_, scale) in enumerate(spec.amounts):
        i, f = fields[len(spec.ids) + 2 * j], fields[len(spec.ids) + 2 * j + 1]
        if not re.fullmatch(r"-?[0-9]*", i) or not re.fullmatch(r"[0-9]+", f):
            return None
        sign = -1 if i.startswith("-") else 1
        value = sign * D((i.lstrip("-") or "0") + "." + f)
        amounts.append(value.quantize(D(1).scaleb(-scale), decimal.ROUND_HALF_UP))
    return ids, amounts


def test_decimal_comma_parser_matches_python_rule(spark):
    rng = random.Random(7)
    spec = X.BILLING_EXPORT
    rows = [("facturation_900.csv", 1, "HEADER")]
    expected = {}
    for n in range(2, 802):
        fields = [str(rng.randint(1, 10 ** 11)) for _ in spec.ids]
        if rng.random() < 0.05:
            fields[rng.randrange(len(fields))] = rng.choice(["", "x1", "1.5"])
        for _, scale in spec.amounts:
            fields += _amount_fields(rng, scale)
        line = ",".join(fields)
        rows.append(("facturation_900.csv", n, line))
        expected[n] = _python_decimal_comma(line.split(","), spec)
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: r for r in X.parse_decimal_comma(lines, spec).collect()}
    assert set(got) == set(expected)
    accepted = 0
    for n, want in expected.items():
        row = got[n]
        if want is None:
            assert row.reason is not None, row.line
            continue
        accepted += 1
        assert row.reason is None, (row.line, row.reason)
        assert [row[c] for c in spec.ids] == want[0]
        assert [row[name] for name, _ in spec.amounts] == want[1]
    assert 100 < accepted < 800


def _text(rng):
    alphabet = 'abc XYZ,"é€ ;\'-'
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))


def test_quoted_csv_fields_match_python_csv(spark):
    rng = random.Random(11)
    rows = [("superstore_900.csv", 1, ",".join(X.RETAIL_FIELDS))]
    expected = {}
    for n in range(2, 602):
        width = 21 if rng.random() < 0.85 else rng.choice([1, 20, 22])
        fields = [_text(rng) for _ in range(width)]
        buf = io.StringIO()
        csv.writer(buf, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
                   lineterminator="").writerow(fields)
        rows.append(("superstore_900.csv", n, buf.getvalue()))
        expected[n] = fields
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: r for r in X.retail_fields(lines).collect()}
    for n, fields in expected.items():
        row = got[n]
        assert row.n_fields == len(fields), row.line
        assert row.well_formed
        if len(fields) == 21:
            assert [row[c] for c in X.RETAIL_FIELDS] == fields, row.line


def test_quotes_inside_unquoted_fields_are_text(spark):
    # made-up lines: quotes inside unquoted fields, and a field whose quote never closes
    lines = spark.createDataFrame([("superstore_901.csv", 2, 'p,q"r,s"t'),
                                   ("superstore_901.csv", 3, 'a,"b,c"",d",e'),
                                   ("superstore_901.csv", 4, 'a,"bc,d')],
                                  "file_name string, line_no long, line string")
    rows = {r.line_no: r for r in X.retail_fields(lines).collect()}
    assert (rows[2].n_fields, rows[2].well_formed) == (3, True)
    assert [rows[2].row_id, rows[2].order_id, rows[2].order_date] == ["p", 'q"r', 's"t']
    assert (rows[3].n_fields, rows[3].well_formed) == (3, True)
    assert [rows[3].row_id, rows[3].order_id, rows[3].order_date] == ["a", 'b,c",d', "e"]
    assert rows[4].well_formed is False
