"""Property tests: cleaning is idempotent and total over arbitrary text."""

from hypothesis import given, settings
from hypothesis import strategies as st

from usagelens.functions.accounts import account_domain, account_name, normalize_account
from usagelens.functions.months import normalize_month

MONTH_WORDS = ["Jan", "March", "sep", "Sept", "MAY", "december", "Foo"]
month_text = st.one_of(
    st.none(),
    st.text(max_size=12),
    st.builds(lambda w, y, sep, pad: f"{pad}{w}{sep}{y}{pad}",
              st.sampled_from(MONTH_WORDS), st.integers(0, 3000).map(str),
              st.sampled_from(["-", " ", "  ", "\t", "/"]), st.sampled_from(["", " ", "  "])),
    st.builds(lambda y, m, d, t: f"{y:04d}-{m:02d}-{d:02d}{t}",
              st.integers(0, 9999), st.integers(0, 99), st.integers(0, 99), st.sampled_from(["", " 00:00:00", "T12:30"])),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(month_text, min_size=1, max_size=30))
def test_month_cleaning_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "m string")
    once = normalize_month("m")
    rows = df.select(once.alias("a"), normalize_month(once).alias("b")).collect()
    for r in rows:
        assert r["a"] == r["b"]


account_text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab\\ N.0")), max_size=10))


@settings(max_examples=60, deadline=None)
@given(st.lists(account_text, min_size=1, max_size=30))
def test_accounts_ignore_case_and_padding(spark, values):
    df = spark.createDataFrame([(v, None if v is None else f"  {v.upper()} ") for v in values], "u string, w string")
    cols = []
    for c in ("u", "w"):
        raw = normalize_account(c)
        cols += [raw.alias(f"{c}_raw"), account_domain(raw).alias(f"{c}_dom"), account_name(raw).alias(f"{c}_name")]
    for r in df.select(*cols).collect():
        # Upper-casing and padding change nothing once names are trimmed and lower-cased.
        assert (r["u_raw"], r["u_dom"], r["u_name"]) == (r["w_raw"], r["w_dom"], r["w_name"])
