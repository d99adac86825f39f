"""File I/O and listing utilities for any file system accessible to the Spark session."""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, substr, url_decode

from aerocohort.session import session_settings, get_shuffle_partitions

# Column added by :func:`read_files` with the relative path of each row's source file.
FILE_COLUMN = "_file"

# Spark skips files and directories whose names start with an underscore or a dot.
_HIDDEN_PATH_PATTERN = r"(^|/)[_.]"
_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"

# Prefix of the ViewFs links used to read hidden files.
_LINK_PREFIX = "/file-"


class SharedPath:
    """A path resolved with the session's Hadoop configuration. Supports HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self._system.isFile(self._path)

    def size(self) -> int | None:
        """Return the file size in bytes, or None if the path does not exist."""
        return (
            self._system.getFileStatus(self._path).getLen() if self.exists() else None
        )

    def children(self) -> list[str]:
        """Return this directory's entry names, or an empty list if it does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def files(self) -> list[str]:
        """Recursively list the relative paths of all files, including hidden ones."""
        # List and join the paths in the JVM to avoid several Py4J calls per file.
        jvm = self._spark._jvm
        new_array = self._spark.sparkContext._gateway.new_array
        hadoop = jvm.org.apache.hadoop
        hadoop_util = jvm.org.apache.spark.deploy.SparkHadoopUtil.get()
        leaf_statuses = hadoop_util.listLeafStatuses(self._system, self._path)
        statuses = new_array(hadoop.fs.FileStatus, leaf_statuses.size())
        paths = new_array(jvm.Object, leaf_statuses.size())
        leaf_statuses.copyToArray(statuses)
        jvm.System.arraycopy(
            hadoop.fs.FileUtil.stat2Paths(statuses), 0, paths, 0, len(paths)
        )
        joined_paths = hadoop.util.StringUtils.join(
            "\0", jvm.java.util.Arrays.asList(paths)
        )
        root = self.uri()
        return [
            path[len(root) :].lstrip("/") for path in joined_paths.split("\0") if path
        ]

    def move_to(self, path: str) -> None:
        """Move this file or directory to ``path``, which must not already exist."""
        target = self._path_class(path)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise OSError(f"Could not rename {self.uri()} to {path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by this run."""
        self._system.delete(self._path, True)

    def uri(self) -> str:
        """Return the fully qualified URI, without percent-encoding."""
        return self._system.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self.uri()} was written by someone else")


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def folder_number(name: str) -> str:
    """Build SQL that parses an integer partition value, such as ``year=2023``, from ``path``."""
    return f"try_cast(regexp_extract(path, '.*/{name}=([^/]*)/') AS int) AS {name}"


def list_files(
    spark: SparkSession, path: str, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """List each table file's ``path``, ``length`` and ``modified`` time without opening it.

    Also parses the integer ``partition_columns`` from directory names such as ``year=2023``.
    """
    partition_exprs = map(folder_number, partition_columns)
    return (
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        .selectExpr(
            "path",
            "length",
            "unix_millis(modificationTime) AS modified",
            *partition_exprs,
        )
        .coalesce(spark.sparkContext.defaultParallelism)
    )


def read_files(
    spark: SparkSession,
    path: str,
    schema: str,
    ending: str = "",
    hidden_names: str = ".*",
    **options: str | bool,
) -> DataFrame:
    """Read a file, or a directory's files with the suffix ``ending``, adding ``FILE_COLUMN``.

    Spark normally skips names that start with ``_`` or a dot. Hidden files, including those in
    hidden directories, are also read if their base names match the regex ``hidden_names``. They
    are read in place through the ViewFs links configured by :func:`_mount`.
    """
    location = SharedPath(spark, path)
    if location.is_file():
        root, *files = location.uri().rsplit("/", 1)
        hidden_names = ".*"
    else:
        root, files = location.uri().rstrip("/"), location.files()
    encoded_path_sql = f"regexp_replace(_metadata.file_path, '{_SCHEME_AND_HOST}', '')"
    decoded_path = expr(f"url_decode(replace({encoded_path_sql}, '+', '%2B'))")
    relative_path = substr(
        decoded_path, lit(len(re.sub(_SCHEME_AND_HOST, "", root)) + 2)
    )
    glob_options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*{literal_path(ending)}",
    }
    visible_df = spark.read.load(
        literal_path(location.uri()), schema=schema, **glob_options, **options
    )
    dfs = [
        visible_df.withColumn(FILE_COLUMN, relative_path).filter(
            ~col(FILE_COLUMN).rlike(_HIDDEN_PATH_PATTERN)
        )
    ]

    hidden_files = [
        file
        for file in files
        if re.search(_HIDDEN_PATH_PATTERN, file)
        and file.endswith(ending)
        and re.fullmatch(hidden_names, posixpath.basename(file), re.DOTALL)
    ]
    if hidden_files:
        fs_uri = re.match(_SCHEME_AND_HOST, root)[0]
        encoded_root = _link_name(f"{root.removeprefix(fs_uri)}/".removeprefix("/"))
        link_base = f"{_mount(spark, fs_uri)}{encoded_root}"
        links = [link_base + _link_name(file) for file in hidden_files]
        # Avoid one listing task per link and one subprocess per local file to look up its owner.
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                get_file_parallelism(spark)
            ),
            "spark.sql.sources.ignoreDataLocality": "true",
        }
        with session_settings(spark, listing_conf):
            hidden_df = spark.read.load(
                links, schema=schema, recursiveFileLookup=True, **options
            )
        original_path = url_decode(
            substr(decoded_path, lit(len(_LINK_PREFIX + encoded_root) + 1))
        )
        dfs.append(hidden_df.withColumn(FILE_COLUMN, original_path))
    return reduce(DataFrame.union, dfs)


def get_file_parallelism(spark: SparkSession) -> int:
    """Return the task count for processing small files, regardless of how many there are."""
    return max(4 * spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def _mount(spark: SparkSession, fs_uri: str) -> str:
    """Mount a file system in ViewFs and return the URI prefix to prepend to a :func:`_link_name`.

    Registers one regex rule per file system. The session configuration is sent to every task and
    copied for every file, so one entry per file would take quadratic time in the file count.
    """
    mount_name = hashlib.sha256(fs_uri.encode()).hexdigest()[:32]
    spark.conf.set(
        f"fs.viewfs.mounttable.{mount_name}.linkRegex.^{_LINK_PREFIX}(.+)",
        f"{fs_uri}/$1",
    )
    return f"viewfs://{mount_name}{_LINK_PREFIX}"


def _link_name(path: str) -> str:
    """Encode a path as a single file name, keeping its extension for compression detection."""
    return quote(path, safe="").replace("_", "%5F")
