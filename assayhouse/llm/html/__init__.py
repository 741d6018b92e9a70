"""Extract the main text of web pages using wrappers (page templates) inferred from each host's pages."""

from assayhouse.llm.html.extraction import extract_main_text, learn_wrappers

__all__ = ["extract_main_text", "learn_wrappers"]
