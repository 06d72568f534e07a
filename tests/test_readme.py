"""Check that the Python examples in the README run correctly."""

import re
from pathlib import Path

from tests import handmade


def test_readme_examples_train_model_and_score_stream(spark, small_dir, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    code = "\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL))
    path_overrides = {
        "data/raw": small_dir,
        "inbox": tmp_path / "inbox",
        "out/live": tmp_path / "live",
    }
    for example_path, test_path in path_overrides.items():
        code = code.replace(f'"{example_path}"', repr(str(test_path)))
    handmade.write_rows(
        tmp_path / "inbox/first.parquet", "trips_test", [handmade.trip("a")] * 2
    )

    namespace = {}
    exec(code, namespace)
    (scored,) = namespace["job"].read().collect()
    assert 100 < scored.prediction < 3000
