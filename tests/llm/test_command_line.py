from halfstar.llm.__main__ import main
from halfstar.sources.store import read_table
from tests.llm.support import load_sample_table
from tests.support import get_sample_dir


def test_job_writes_output_table_and_archive_files(spark, tmp_path):
    main(
        [
            "archived_pages",
            "--data",
            get_sample_dir("sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    assert read_table(spark, f"{tmp_path}/archived_pages").count() == len(
        load_sample_table("pages")
    )
    assert list(tmp_path.glob("web_archive/*.wacz"))
