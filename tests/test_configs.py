import pytest

from buildscope.operators import configs as K

FILES = "run_id long, file_name string, content string"
EVENTS = "seq long, run_id long, kind string, status string, ts timestamp_ntz"

YAML_OK = "name: x\non: push\nsteps:\n  - name: a\n    command: yes\n  - parallel:\n" \
          "      - name: p1\n        command: c1\n        image: img\n        parallel: [1]\n" \
          "      - name: p2\n        command: c2\n  - parallel: []\n  - name: b\n"


@pytest.mark.parametrize("name,text,error,n", [
    (".pipeline.yml", YAML_OK, None, 4),
    (".pipeline.yml", "steps: [a\n", "parse_error", None),
    (".pipeline.yml", "", "empty_config", None),
    (".pipeline.json", "null", "empty_config", None),
    (".pipeline.json", "  \n", "empty_config", None),
    (".pipeline.yml", "# only a comment\n", "empty_config", None),
    (".pipeline.yml", "steps: 3\n", "bad_steps", None),
    (".pipeline.yml", "name: only\n", None, 0),
    (".pipeline.yml", "steps: null\n", None, 0),
    (".pipeline.json", '{"steps": [{"name": "a"}], "steps": []}', None, 0),
    (".pipeline.yml", "steps: []\nsteps: [1]\n", "parse_error", None),
])
def test_parse_cases(name, text, error, n):
    err, steps = K.parse_config_text(name, text)
    assert err == error
    if n is not None:
        import json
        assert len(json.loads(steps)) == n


def test_yaml_12_scalars():
    import json
    err, steps = K.parse_config_text(".pipeline.yml",
                                     "steps:\n  - name: on\n    command: 010\n    image: yes\n")
    assert err is None
    assert json.loads(steps)[0] == {"name": "on", "command": "10", "image": "yes",
                                    "parallel": None}


def _runs(spark, files):
    events = spark.createDataFrame([(i, r, "started", "running", None)
                                    for i, r in enumerate({f[0] for f in files} | {99})], EVENTS)
    return K.pick_configs(spark.createDataFrame(files, FILES), events)


def test_pick_prefers_yml_by_presence(spark):
    files = [(1, ".pipeline.yml", "steps: [a\n"), (1, ".pipeline.json", '{"steps": []}'),
             (2, ".Pipeline.json", "{}"), (2, ".pipeline.yml.bak", "steps: []"),
             (3, ".pipeline.json", '{"steps": []}'), (3, ".pipeline.yaml", "steps: []")]
    got = {r.run_id: (r.file_name, r.error) for r in _runs(spark, files).collect()}
    assert got == {1: (".pipeline.yml", None), 2: (None, "no_config"),
                   3: (".pipeline.yaml", None), 99: (None, "no_config")}
    parsed = {r.run_id: r.error for r in K.parse_configs(_runs(spark, files)).collect()}
    assert parsed == {1: "parse_error", 2: "no_config", 3: None, 99: "no_config"}


def test_expand_steps(spark):
    parsed = K.parse_configs(_runs(spark, [(1, ".pipeline.yml", YAML_OK)]))
    rows = [(r.stage_no, r.member_no, r.is_parallel, r.name, r.image, r.valid)
            for r in K.expand_steps(parsed).orderBy("stage_no", "member_no").collect()]
    assert rows == [(0, 0, False, "a", "node:18-alpine", True),
                    (1, 0, True, "p1", "img", True),
                    (1, 1, True, "p2", "node:18-alpine", True),
                    (3, 0, False, "b", "node:18-alpine", False)]
