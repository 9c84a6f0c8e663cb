"""Compare JSON extraction with Python's parser on synthetic, often deliberately malformed input."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duecare.functions.json_text import extract_member_text
from duecare.functions.messages import parse_reply_status
from duecare.operators.cohort import due_cohort
from duecare.operators.readings import extract_raw_readings
from duecare.plans.defaults import EXTRACT_RUN
from tests import builders as b
from tests.comparing import values

batch_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

strings = st.text(alphabet='a1 ":,{}[]\\\n\té😀', max_size=5) | st.sampled_from(
    ["value", "code", "}}"]
)
scalars = (
    strings
    | strings
    | st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
)
json_values = (
    scalars
    | st.lists(scalars, max_size=1)
    | st.dictionaries(strings, scalars, max_size=1)
)


@st.composite
def written(draw, documents):
    """Serialize a document as JSON with varied formatting, sometimes truncated or with trailing junk."""
    separators = draw(
        st.sampled_from([(",", ":"), (",", ":"), (", ", ": "), (" ,\n", " : ")])
    )
    text = json.dumps(
        draw(documents), separators=separators, ensure_ascii=draw(st.booleans())
    )
    corrupted = [
        text[: draw(st.integers(0, len(text)))],
        text + draw(st.sampled_from('}],x"')),
    ]
    return draw(st.sampled_from([text] * 6 + corrupted))


def extract_json_scalar(text: str, *path):
    try:
        node = json.loads(text, parse_int=str, parse_float=str)
        for key in path:
            node = node[key] if isinstance(node, (dict, list)) else None
    except (ValueError, LookupError, TypeError):
        return None
    if isinstance(node, bool):
        return json.dumps(node)
    return node if isinstance(node, str) else None


telecoms = st.dictionaries(
    st.sampled_from(["system", "value", "use", "a value"]), json_values
)
quantities = st.fixed_dictionaries(
    {"value": st.integers() | json_values, "unit": strings}
)
components = st.builds(
    lambda system, code, value: {
        "code": {"coding": [{"system": system, "code": code}]},
        **value,
    },
    scalars,
    scalars,
    st.fixed_dictionaries({"valueQuantity": quantities})
    | st.fixed_dictionaries({"valueDateTime": json_values})
    | st.fixed_dictionaries({"valueInteger": st.integers()}),
)


@batch_settings
@given(st.lists(written(telecoms), min_size=60, max_size=60))
def test_extract_member_text_matches_python_parser(spark, texts):
    actual = b.evaluate(spark, lambda text: extract_member_text(text, "value"), texts)
    assert actual == [extract_json_scalar(text, "value") for text in texts]


@batch_settings
@given(
    st.lists(
        st.tuples(written(quantities | json_values), written(components)), min_size=30
    )
)
def test_extract_raw_readings_matches_python_parser(spark, pairs):
    rows, expected = [], []
    for obs_id, (value, component) in enumerate(pairs):
        rows.append(
            b.observation(
                observation_id=obs_id, code="c", value_x=value, components=[component]
            )
        )
        coding = [
            extract_json_scalar(component, "code", "coding", 0, member)
            for member in ("system", "code")
        ]
        texts = extract_json_scalar(component, "valueDateTime"), extract_json_scalar(
            component, "valueQuantity", "value"
        )
        expected.append(
            (
                obs_id,
                0,
                b.LOINC,
                "c",
                extract_json_scalar(value),
                extract_json_scalar(value, "value"),
            )
        )
        expected.append((obs_id, 1, *coding, *texts))
    readings = extract_raw_readings(b.table(spark, "observations", rows))
    columns = (
        "observation_id",
        "position",
        "code_system",
        "code",
        "date_text",
        "number_text",
    )
    assert values(readings, *columns) == expected


def test_extract_member_text_edge_cases(spark):
    cases = {
        '{"value":12.50}': "12.50",
        '{"value":1e3}': "1e3",
        '{"value":' + "9" * 50 + "}": "9" * 50,
        '{"value":"null"}': "null",
        '{"value":"[1]"}': "[1]",
        '{"valu\\u0065":7}': "7",
        ' {"value":"a"} ': "a",
        '{"Value":"a"}': None,
        '{"a":{"value":"a"}}': None,
        '[{"value":"a"}]': None,
        "{'value':'a'}": None,
        '{"value":012}': None,
        '{"value":NaN}': None,
        '{"value":"a",}': None,
        '{"value":"a\tb"}': None,
        '{"value":"a"},{"value":"b"}': None,
        '{"value":"a"},"x":1': None,
        '{"value":"a"}}]} junk': None,
        '{"value":"a"},0]': None,
        '{"value":"a"},"0"] junk': None,
        '{1:2,"value":"a"}': None,
        '{"value":"a","use":"\\q"}': None,
        '{"value":"=a"}': "=a",
        '{"value":""}': "",
        '{"value":"a","value":"b"}': "b",
        '{"value":1,"valu\\u0065":2}': "2",
        '{"value":"a","value":null}': None,
        '{"value":"a","value":{"b":1}}': None,
        '{"use":"x","value":"a","use":"y"}': "a",
        '{"use":{"x":1,"x":2},"value":"a"}': "a",
        None: None,
    }
    actual = b.evaluate(
        spark, lambda text: extract_member_text(text, "value"), list(cases)
    )
    assert dict(zip(cases, actual)) == cases


def test_error_code_is_parsed_only_from_well_formed_reply(spark):
    cases = {
        '{"error":{"code":422}}': 422,
        '{"error":{"code":1},"error":{"code":422}}': 422,
        '{"error":{"code":422}},"x":1': 500,
        '{"error":{"code":422}}}]} junk': 500,
        '{"error":{"code":422}},{"seal":"0"}]} junk': 500,
    }
    actual = b.evaluate(
        spark, lambda detail: parse_reply_status(F.lit(400), detail), list(cases)
    )
    assert dict(zip(cases, actual)) == cases


def test_coding_with_duplicate_json_key_still_excludes_patient(spark):
    condition = b.condition(
        "M1", codings=['{"system":"s","system":"s","code":"86569001"}']
    )
    inputs = b.make_cohort_inputs(
        spark, [b.observation("M1"), b.observation("M2")], [condition]
    )
    assert values(due_cohort(*inputs, EXTRACT_RUN), "identifier") == ["M2"]
