"""DataFrame transformations that bind ABIs to logs and then label, decode and audit the logs."""
