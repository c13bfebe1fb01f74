"""Shared options and I/O for jobs that read text files and write to an output directory."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.validation import BadLineError, LineRange, validate_inputs
from tallyworks.sinks.console import RowLimit
from tallyworks.sinks.folders import output_folder
from tallyworks.sources.text_files import TEXT, read_lines

Parser = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FileJob:
    """A single run of a file job, configured by the keyword options common to all file jobs.

    `file_format` is the input format (see `sources.text_files`). If `strict` is set, an invalid line raises
    `BadLineError` before anything is written, instead of being quarantined. `replace` moves existing output aside
    instead of failing. `show` is the number of result rows to print, or "all".

    `verdicts` caches validation results, so strict runs that share the dictionary validate the same inputs only
    once. Discard it when the input files change.
    """

    spark: SparkSession
    file_format: str = TEXT
    strict: bool = False
    replace: bool = False
    show: RowLimit = 0
    verdicts: dict[tuple, BadLineError | LineRange | None] = field(
        default_factory=dict, compare=False
    )

    def output(self, path: str) -> AbstractContextManager[str]:
        """Return a context manager that yields the directory to write to for output destined for `path`."""
        return output_folder(self.spark, path, self.replace)

    def check(
        self, *inputs: tuple[str, Parser], with_span: bool = False
    ) -> LineRange | None:
        """In strict mode, validate the inputs in order and raise `BadLineError` for the first invalid line.

        If `with_span` is set and validation passes, return the range of per-file line numbers.
        """
        if not self.strict:
            return None
        cache_key = (self.file_format, inputs, with_span)
        if cache_key not in self.verdicts:
            parsed = (
                parse(read_lines(self.spark, path, self.file_format, "per_file"))
                for path, parse in inputs
            )
            try:
                self.verdicts[cache_key] = validate_inputs(*parsed, with_span=with_span)
            except BadLineError as error:
                self.verdicts[cache_key] = error
        if isinstance(result := self.verdicts[cache_key], BadLineError):
            raise result
        return result

    def read(self, *inputs: tuple[str, Parser]) -> list[DataFrame]:
        """Read and parse each `(path, parser)` input, validating first in strict mode."""
        self.check(*inputs)
        return [
            parse(read_lines(self.spark, path, self.file_format))
            for path, parse in inputs
        ]
