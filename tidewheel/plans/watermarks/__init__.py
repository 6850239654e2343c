"""Event-time watermarks, watermark lag and late records."""
