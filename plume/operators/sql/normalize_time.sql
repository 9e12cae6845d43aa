SELECT uid, pos, timestamp FROM timed
