import subprocess
import sys
from pathlib import Path

ROOT = str(Path(__file__).resolve().parents[1])


def test_task_retries_are_exactly_once_without_package_installed_on_workers(tmp_path):
    # Only the driver can import the library because workers start in a different directory.
    script = f"import sys; sys.path.insert(0, {ROOT!r}); from tests.failing_tasks import main; main(sys.argv[1])"
    command = [sys.executable, "-c", script, str(tmp_path)]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-3_000:]
    assert "machine lost" in result.stderr
