"""Compute the velocity between two detections of a track."""


def velocity_sql(earlier: str, later: str) -> str:
    """Build SQL for the velocity in pixels per frame between two (`centroids_x`, `frames`) structs.

    The result is null if the frames are equal or a value is missing or non-finite.
    """
    displacement = f"{later}.centroids_x - {earlier}.centroids_x"
    velocity = (
        f"try_divide({displacement}, try_subtract({later}.frames, {earlier}.frames))"
    )
    return f"if(abs({velocity}) < double('inf'), {velocity}, null)"
