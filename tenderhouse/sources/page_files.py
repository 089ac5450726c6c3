"""Raw pages as individual files: ``<month folder>/pagina_0001.json``.

From page 10,000 on, each range of pages has a subfolder, so that many tasks list a large month.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderhouse.runtime.filesystem import Folder
from tenderhouse.runtime.frames import strings_to_df
from tenderhouse.sources.files import read_file_text, list_files, write_files

PAGE_FILE_PATTERN = r"/pagina_(-?[0-9]+)\.json\z"
PAGES_PER_FOLDER = 10_000

# A month folder is named ano_mes=202401, or 2024_01 in legacy landing zones.
MONTH_FOLDER_PATTERN = r"(?:\A|/)ano_mes=([^/]*)/"
LEGACY_MONTH_FOLDER_PATTERN = r"\A([0-9]{4})_([0-9]{2})/"


def month_folder() -> Column:
    return F.concat(F.lit("ano_mes="), F.url_encode("ano_mes"))


def page_path(folder: Column) -> Column:
    """Build the file path for each ``pagina`` under its month ``folder``."""
    first_page = F.col("pagina") - F.col("pagina") % PAGES_PER_FOLDER
    range_folder = F.when(first_page != 0, F.format_string("paginas_%d", first_page))
    return F.concat_ws(
        "/", folder, range_folder, F.format_string("pagina_%04d.json", "pagina")
    )


def write_page_files(pages: DataFrame, location: str) -> int:
    """Write each page's ``conteudo`` verbatim (an empty file if null) and return the page count."""
    return write_files(pages, location, page_path(month_folder()), F.col("conteudo"))


def read_page_folders(
    folders: DataFrame, location: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Read the page files in each ``folder`` under ``location``.

    Returns ``path``, the ``ano_mes`` and ``pagina`` parsed from it, ``conteudo`` and the folder's
    ``passthrough_cols``. A file that is not valid UTF-8 has a null ``conteudo`` and is therefore
    treated as unreadable.
    """
    normalized_path = F.regexp_replace(
        "path", LEGACY_MONTH_FOLDER_PATTERN, "ano_mes=$1$2/"
    )
    pages = list_files(folders, location, passthrough_cols).filter(
        F.col("path").rlike(PAGE_FILE_PATTERN)
    )
    return pages.select(
        "path",
        F.url_decode(F.regexp_extract(normalized_path, MONTH_FOLDER_PATTERN, 1)).alias(
            "ano_mes"
        ),
        F.regexp_extract("path", PAGE_FILE_PATTERN, 1)
        .try_cast("bigint")
        .alias("pagina"),
        read_file_text(folders.sparkSession, location).alias("conteudo"),
        *passthrough_cols,
    )


def list_month_folders(spark: SparkSession, location: str) -> list[str]:
    """Return the names of the month folders directly under ``location``."""
    names = Folder(spark, location).names()
    return [
        name
        for name in names
        if re.match(f"{MONTH_FOLDER_PATTERN}|{LEGACY_MONTH_FOLDER_PATTERN}", f"{name}/")
    ]


def read_page_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the pages from all month folders under ``location``."""
    return read_page_folders(
        strings_to_df(spark, "folder", list_month_folders(spark, location)), location
    )
