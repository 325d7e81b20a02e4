"""Web request log analytics: device and host activity histories, and user and page reports."""
