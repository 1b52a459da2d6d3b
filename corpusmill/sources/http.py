"""A transport that fetches pages over HTTP with the standard library."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote
from urllib.request import Request, urlopen

#: Payload format by the subtype of a response's content type.
FORMATS = {"html": "html", "xhtml+xml": "html", "json": "json", "pdf": "pdf", "plain": "text"}


class HttpGet:
    """``transport(url, timeout) -> (format, body)`` for the fetch jobs.

    An error status, a timeout and a URL that isn't HTTP raise, so the fetch tries
    again and then stores the failure. The format is None if the content type
    doesn't tell it. ``opener`` replaces ``urllib.request.urlopen``, for example
    by one that uses a proxy, and must be picklable.
    """

    def __init__(self, headers: dict[str, str] | None = None, opener: Callable = urlopen):
        self.headers, self.opener = headers or {}, opener

    def __call__(self, url: str, timeout: float) -> tuple[str | None, bytes]:
        if not url.lower().startswith(("http://", "https://")):
            raise ValueError(f"not an HTTP URL: {url}")
        request = Request(quote(url, safe="%/:=&?~#+!$,;'@()*[]"), headers=self.headers)
        with self.opener(request, timeout=timeout) as response:
            return FORMATS.get(response.headers.get_content_subtype()), response.read()
