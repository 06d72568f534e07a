"""Check that the example in the package README runs correctly."""

import re
from pathlib import Path

from tripcast import llm


def test_readme_example_packs_and_stores_corpus(spark, small_dir, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    (code,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {}
    exec(
        code.replace('"data/', f'"{small_dir}/').replace('"out/', f'"{tmp_path}/'),
        namespace,
    )
    assert max(len(row.ids) for row in namespace["sequences"].collect()) == 4 * 2048
    assert sum(len(row.ids) for row in namespace["excerpt"].collect()) == 4 * 100
