"""HTTP client for the weather archive's JSON API."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

from skyledger.schema import MEASURES
from skyledger.sources.archive_service import HTTP_OK

SECONDS_PER_HOUR = 3600


@dataclass(frozen=True)
class ArchiveHttpClient:
    """HTTP client for use as `CallableArchiveService.call`.

    A response's `hourly` object contains `time` and one list per variable. HTTP 200 counts as a success regardless of
    the body; fields that cannot be parsed are null.
    """

    url: str
    timeout_seconds: float = 60.0

    def __call__(self, parameters: Mapping[str, Any]) -> dict[str, Any]:
        status, body = self._get([parameters])
        payload = body[0] if isinstance(body, list) and len(body) == 1 else body
        return {
            "http_status": status,
            **(_parse_response(payload, parameters) if status == HTTP_OK else {}),
        }

    def together(self, locations: Sequence[Mapping[str, Any]]) -> dict[str, Any]:
        """Fetch locations that share a date range, variables and time zone, for use as `CallableBatchService.call`.

        Responses are matched to locations by position, so none are returned if the counts differ.
        """
        status, body = self._get(locations)
        payloads = body if isinstance(body, list) else [body]
        if status != HTTP_OK or len(payloads) != len(locations):
            return {"http_status": status}
        responses = [
            _parse_response(*pair) if isinstance(pair[0], dict) else None
            for pair in zip(payloads, locations)
        ]
        return {"http_status": status, "answers": responses}

    def _get(self, locations: Sequence[Mapping[str, Any]]) -> tuple[int, Any]:
        query = {
            name: ",".join(str(location[name]) for location in locations)
            for name in ("latitude", "longitude")
        }
        query |= {
            name: locations[0][name] for name in ("start_date", "end_date", "timezone")
        }
        query |= {
            "hourly": ",".join(_get_requested_variables(locations[0])),
            "timeformat": "unixtime",
        }
        try:
            with urlopen(
                f"{self.url}?{urlencode(query)}", timeout=self.timeout_seconds
            ) as response:
                content = response.read()
        except HTTPError as http_error:
            return http_error.code, None
        except HTTPException as error:
            raise ConnectionError("The answer was cut short.") from error
        try:
            return HTTP_OK, json.loads(content)
        except ValueError:
            return HTTP_OK, None


def _get_requested_variables(parameters: Mapping[str, Any]) -> list[str]:
    """Return the requested variables in `MEASURES` order, since their arrays are named by position downstream."""
    requested = [name for name in parameters["variables"] or [] if name]
    return sorted(
        requested,
        key=lambda name: MEASURES.index(name) if name in MEASURES else len(MEASURES),
    )


def _parse_response(answer: Any, parameters: Mapping[str, Any]) -> dict[str, Any]:
    fields = answer if isinstance(answer, dict) else {}
    tz_abbreviation = fields.get("timezone_abbreviation")
    return {
        "location_id": parameters["location_id"],
        **{
            name: fields.get(name)
            for name in ("latitude", "longitude", "elevation", "utc_offset_seconds")
        },
        "timezone_abbreviation": (
            tz_abbreviation.encode(errors="replace")
            if isinstance(tz_abbreviation, str)
            else None
        ),
        "hourly": _parse_hourly(
            fields.get("hourly"), _get_requested_variables(parameters)
        ),
    }


def _parse_hourly(hourly: Any, variables: list[str]) -> dict[str, Any] | None:
    times = hourly.get("time") if isinstance(hourly, dict) else None
    if not (
        times
        and isinstance(times, list)
        and all(isinstance(time, int) for time in times)
    ):
        return None
    step = times[1] - times[0] if len(times) > 1 else SECONDS_PER_HOUR
    arrays = [hourly.get(name) for name in variables]
    return {
        "time_start": times[0],
        "time_end": times[-1] + step,
        "step_seconds": step,
        "variables": arrays,
    }
