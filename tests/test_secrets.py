"""Secrets in logs are found wherever they stand, and masked."""

import random

from buildscope import schemas
from buildscope.operators import secrets


def test_places_and_masks_match_plain_search(spark):
    rng = random.Random(4)
    # made-up secrets over two letters, so that they overlap and hold each other
    known = ["".join(rng.choice("aé") for _ in range(n)) for n in (16, 16, 17, 20)] + ["a" * 16, "a" * 18, "short"]
    lines = ["".join(rng.choice(["a", "é", "b", rng.choice(known)]) for _ in range(rng.randint(0, 12))) for _ in range(200)]
    lines += ["a" * 40, "a" * 15, "", "x" + known[0] + known[1] + "y"]
    logs = spark.createDataFrame([(i, i % 3 or None, None, line, None) for i, line in enumerate(lines)], schemas.LOGS)
    table = spark.createDataFrame([("webhook_secret", i, s) for i, s in enumerate([*known, known[0]])],
                                  "kind string, source_id long, secret string").where("length(secret) >= 16")
    places = secrets.secret_places(logs, table)
    held = {i: [s for s in known if len(s) >= 16 and s in line] for i, line in enumerate(lines)}
    assert {(r.log_id, r.source_id) for r in places.collect()} == {
        (i, n) for i, some in held.items() for n, s in enumerate([*known, known[0]]) if s in some}
    masked = {r.id: r.line for r in secrets.mask_secrets(logs, places).collect()}
    for i, line in enumerate(lines):
        gone = {at + k for s in held[i] for at in range(len(line)) if line.startswith(s, at) for k in range(len(s))}
        want = "".join("" if at in gone and at - 1 in gone else secrets.MASK if at in gone else c
                       for at, c in enumerate(line))
        assert masked[i] == want
