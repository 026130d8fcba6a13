"""The person and the secret in this file are made up for the tests."""

import pytest

from pipekit.analytics.people import PERSON_SCHEMA
from pipekit.analytics.sensors import MESSAGE_SCHEMA
from pipekit.cli import JOBS, main
from pipekit.operators.tokenization import HmacTokenizer
from pipekit.sources.schemas import schema_as_json
from tests.support import at, data_folder


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a function that runs a CLI command, with ``@`` replaced by ``tmp_path``, and returns its stdout."""

    def run_command(command_line):
        main([arg.replace("@", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out

    return run_command


def test_convert_files_tokenizes_with_secret_file(command, tmp_path, stored):
    for name, content in {
        "schema": schema_as_json(PERSON_SCHEMA),
        "in.csv": "1,Ann,\n",
        "key": "made up\n",
    }.items():
        (tmp_path / name).write_text(content)
    stdout = command(
        "convert-files --schema-file @/schema --input-pattern @/*.csv --input-format csv --output @/out"
        " --output-format parquet --dead-letters @/dead --tokenize ssn --secret-file @/key"
    )
    assert stdout == "n_dead_letters: 0\nn_records: 1\n"
    assert stored("out").collect() == [
        (HmacTokenizer(["ssn"], b"made up").token("1"), "Ann", None)
    ]


def test_streaming_job_prints_counters(command, feed):
    feed(MESSAGE_SCHEMA).publish((1, at(0), "t,f,m,bar,3"))
    options = "--checkpoint @/checkpoint --until caught-up --limit maxFilesPerTrigger=1"
    assert "bad-counter: 1" in command(
        f"sort-readings --subscription @/topic --output @/out {options}"
    )


def test_setup_sql_creates_table_before_job_runs(spark, feed, path, stored):
    source = feed("id bigint")
    source.publish((7,))
    ddl = f"CREATE TABLE declared (id bigint) USING parquet LOCATION '{path('rows')}'"
    job_args = [
        "load-into-table",
        "--source",
        source.address,
        "--table",
        "declared",
        "--schema",
        "id:INTEGER",
    ]
    main(["--setup-sql", ddl, *job_args])
    assert stored("rows").collect() == [(7,)]


@pytest.mark.parametrize("job", JOBS)
def test_every_command_has_help_text(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__.replace("_", "-"), "--help"])
    help_text = capsys.readouterr().out
    assert job.__doc__.splitlines()[0] in help_text and ":param" not in help_text


def test_named_query_result_is_printed_or_saved(command, stored):
    command_line = f"query --name score_totals --data-dir {data_folder('sf0.001')}"
    assert "mean_score" in command(command_line)
    assert command(f"{command_line} --save-to @/out") == ""
    assert stored("out").count() == 1


def test_error_lists_missing_required_options(command, capsys):
    with pytest.raises(SystemExit):
        command("monitor-sensors")
    assert (
        "required: --subscription, --error-topic, --table, --checkpoint"
        in capsys.readouterr().err
    )
